import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugehouse.llm import arrays
from gaugehouse.llm.corpus import filter_most_frequent
from gaugehouse.llm.texts import iter_chunks, split_words
from gaugehouse.sources.tables import create_inline_table
from tests.llm.corpora import words_of
from tests.support import collect_sorted_rows


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab \t\n\x0b\x1c\x85\xa0é📦", max_size=12), max_size=6))
def test_split_words_matches_reference_regex(texts):
    words = split_words(pa.array(["sliced away", *texts], pa.string())[1:])
    decoded = words.vocabulary.take(words.codes).to_pylist()
    assert [
        decoded[start:stop] for start, stop in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


def test_string_hashes_are_sensitive_to_order_and_length():
    texts = ["", "\0", "\0\0", "ab", "ba", "ab\0", *map(str, range(50_000))]
    hashes = arrays.hash_strings(pa.array(texts))
    assert len(np.unique(hashes)) == len(texts)
    assert arrays.hash_strings(pa.array(["ba"]))[0] == hashes[4]


def test_chunks_are_size_bounded_without_splitting_rows():
    batch = pa.record_batch({"text": ["aaa", "bb", "c" * 50, "", "d", "eeee"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in iter_chunks([batch], chunk_bytes=5)
    ]
    assert chunks == [["aaa", "bb"], ["c" * 50], ["", "d", "eeee"]]


def test_filter_most_frequent_respects_limit_with_ties(spark):
    counts = create_inline_table(
        spark, [(count,) for count in (900, 8, 7, 7, 7, 1)], "count long"
    )
    assert collect_sorted_rows(filter_most_frequent(counts, 4)) == [(8,), (900,)]
    assert filter_most_frequent(counts, 6).count() == 6
