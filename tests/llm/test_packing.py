import json
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from gaugehouse.llm import packing, queries
from gaugehouse.llm.tokenization import TokenizerFile, WordwiseEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u3000aé1.'📦科",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return TokenizerFile.read()


@pytest.fixture(scope="module")
def plain_ids(tokenizer):
    reference_tokenizer = Tokenizer.from_str(tokenizer.definition)
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return WordwiseEncoder(tokenizer)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)
        | st.text(max_size=12),
        max_size=6,
    )
)
def test_wordwise_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    chunks = encoder.encode(
        [pa.array(batch, pa.string()) for batch in (texts[:2], texts[2:])]
    )
    actual = [
        ids[start:stop].tolist()
        for ids, offsets in chunks
        for start, stop in zip(offsets, offsets[1:])
    ]
    assert actual == list(map(plain_ids, texts))


def test_special_tokens_can_be_encoded_as_plain_text():
    [(ids, _)] = WordwiseEncoder(TokenizerFile.read(specials_as_text=True)).encode(
        [pa.array(["a <|endoftext|>"])]
    )
    assert len(ids) > 3


def test_rejects_tokenizer_with_normalizer(tmp_path):
    (tmp_path / "other.json").write_text(
        json.dumps({"normalizer": {"type": "NFC"}, "pre_tokenizer": None})
    )
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile.read(str(tmp_path / "other.json"))


@pytest.mark.parametrize("window", [1, 7, 64])
def test_best_fit_decreasing_picks_fullest_window_that_fits(window):
    lengths = np.array(random.Random(window).choices(range(1, window + 1), k=600))
    window_ids, offsets = packing.best_fit_decreasing(lengths, window)
    used_tokens = {}
    for piece in np.argsort(-lengths, kind="stable"):
        best_fit_size = max(
            (size for size in used_tokens.values() if size + lengths[piece] <= window),
            default=0,
        )
        assert offsets[piece] == used_tokens.get(window_ids[piece], 0) == best_fit_size
        used_tokens[window_ids[piece]] = best_fit_size + lengths[piece]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer, plain_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 31,
        " a" * 32,
        prose(0, 20_000),
        *(prose(n, n % 40) for n in range(150)),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "start length ids")
    pieces = with_conflicting_columns(
        packing.chunk_documents(docs, tokenizer, window=32, end_id=7),
        "offset group piece",
    )
    packed = packing.pack_pieces(pieces, window=32, pieces_per_group=500)
    sequences = {
        row.sequence_id: row
        for row in packing.assemble_sequences(packed, window=32, pad_id=9).collect()
    }

    restored = [[] for _ in texts]
    for piece in packed.orderBy("start").collect():
        assert piece.start == len(restored[piece.doc_id]) and piece["a.b"] == "extra"
        assert piece.length == min(32, piece.doc_tokens - piece.start)
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")
        restored[piece.doc_id] += ids[
            piece.offset : piece.offset + piece.length
        ].tolist()
    assert restored == [[*plain_ids(text), 7] for text in texts]
    for row in sequences.values():
        assert np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist() == [9] * (
            32 - sum(row.lengths)
        )


def test_packing_ties_and_duplicates_is_independent_of_partitioning(spark, tokenizer):
    def run_packing(num_partitions):
        docs = documents(spark, ["same words here"] * 20, num_partitions)
        return collect_sorted_rows(
            packing.pack_pieces(
                packing.chunk_documents(docs.union(docs), tokenizer, 16), 16, 15
            )
        )

    assert run_packing(1) == run_packing(5)
    assert len(run_packing(1)) == 40


@pytest.mark.parametrize("hot_id", ["-1", "NULL"])
def test_skewed_id_is_distributed_across_groups(spark, monkeypatch, tokenizer, hot_id):
    monkeypatch.setattr(packing, "PIECES_PER_GROUP", 100)
    docs = spark.range(2_000, numPartitions=1).selectExpr(
        f"if(id % 2 = 0, {hot_id}, id) AS doc_id", "'a' AS text"
    )
    packed = packing.pack_documents(docs, tokenizer, 8).toPandas()
    assert (
        len(packed) == len(packed.drop_duplicates(["sequence_id", "offset"])) == 2_000
    )
    assert (packed.sequence_id % 20).value_counts().max() < 250


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_pack_documents_matches_chunking_then_packing(spark, tokenizer, texts):
    docs = documents(spark, texts)
    packed = collect_sorted_rows(packing.pack_documents(docs, tokenizer, 64))
    assert packed == collect_sorted_rows(
        packing.pack_pieces(packing.chunk_documents(docs, tokenizer, 64), 64)
    )
    assert len(packed) == len(texts)


def test_sample_corpus_packs_with_little_padding(spark, plain_ids):
    pieces = queries.packed_sequences(spark, data_folder("sf0.001")).toPandas()
    ids = {
        row.doc_id: [*plain_ids(row.text), 0]
        for row in load_sample_table("documents", "sf0.001").itertuples()
    }
    assert (
        pieces.length.sum()
        == sum(map(len, ids.values()))
        > 0.95 * packing.WINDOW * pieces.sequence_id.nunique()
    )
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            np.array(ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
