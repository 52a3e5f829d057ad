import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from gaugehouse.llm import arrays, bit_predictors, context_mixing, queries
from gaugehouse.llm.bit_predictors import LOG_ODDS_STEP, word_masks
from gaugehouse.llm.context_mixing import score_texts, train_mixer
from gaugehouse.llm.nibbles import NibbleCode, encode_normalized_bytes
from gaugehouse.llm.texts import map_batches, small_batches
from gaugehouse.llm.unigram import count_tokens, compute_unigram_scores
from gaugehouse.sources.tables import create_inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

TRAINING_TEXTS = [prose(n, 80) for n in range(400)]


def stream_of(text):
    return "".join(word + " " for word in words_of(text, lower=True)).encode() + b"\n"


def compute_bits(mixer, text):
    return mixer.bits(
        mixer.code.spell(*encode_normalized_bytes(pa.array([text or ""])))
    )[0]


@pytest.fixture(scope="module")
def mixer(spark):
    return train_mixer(
        with_conflicting_columns(
            documents(spark, [*TRAINING_TEXTS, None]), "set_aside"
        ),
        table_bits=17,
    )


@pytest.mark.parametrize("head_tokens", [0, 20, 10_000])
def test_unigram_scores_match_brute_force(spark, head_tokens):
    texts = [*TRAINING_TEXTS[:30], *EDGE_CASE_TEXTS, "x" * 100, prose(1, 50_000)]
    tokenized = [[*words_of(text, lower=True), None] for text in texts]
    counts = Counter(token for tokens in tokenized[1::2] for token in tokens)
    total = counts.total() + len(counts) + 1

    docs = with_conflicting_columns(documents(spark, texts), "token count row")
    model = count_tokens(docs.where("doc_id % 2 = 1"))
    assert (model.tokens, model.distinct) == (counts.total(), len(counts))
    scores = [
        sum(math.log10((counts[token] + 1) / total) for token in tokens)
        for tokens in tokenized
    ]
    expected = [
        (n, len(tokens), sum(token in counts for token in tokens), scores[n])
        for n, tokens in enumerate(tokenized)
    ]
    assert_same_rows(
        compute_unigram_scores(docs.union(docs), model, head_tokens).collect(),
        expected * 2,
    )


def test_nibble_streams_encode_each_text_with_independent_history():
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, "Averyverylongword ! b"]]
    code = NibbleCode(
        np.bincount(
            np.frombuffer(stream_of(TRAINING_TEXTS[0]), np.uint8), minlength=256
        )
        * 1_000
    )
    assert (16.0**-code.lengths).sum() == 1 and code.lengths[ord(" ")] == 1

    streams = code.spell(*encode_normalized_bytes(pa.array(texts)))
    actual = list(
        zip(
            streams.branches,
            streams.history,
            streams.history & word_masks(streams.history),
            strict=True,
        )
    )
    for text, start, stop in zip(texts, streams.offsets, streams.offsets[1:]):
        data, expected = stream_of(text), []
        for position, byte in enumerate(data):
            history = data[:position].rjust(7)[-7:]
            contexts = int.from_bytes(history), int.from_bytes(history.split(b" ")[-1])
            expected += [
                (branch, *contexts) for branch in code.paths[byte, : code.lengths[byte]]
            ]
        assert actual[start:stop] == expected


def test_order2_predictor_log_odds_match_bit_counts(mixer):
    data = b"".join(map(stream_of, TRAINING_TEXTS))
    next_nibbles = [
        f"{mixer.code.paths[ord(byte), 0]:04b}"
        for byte in re.findall(b"(?<=ta).", data)
    ]
    streams = mixer.code.spell(*encode_normalized_bytes(pa.array(["ta"])))
    space_index = np.flatnonzero(streams.history == int.from_bytes(b"     ta"))[:1]
    history = streams.history[space_index]
    branch = streams.branches[space_index]

    prefix_counts = [
        sum(nibble.startswith(f"{branch[0]:04b}"[:length]) for nibble in next_nibbles)
        for length in range(5)
    ]
    expected = [
        math.log(
            (prefix_counts[bit + 1] + 0.1)
            / (prefix_counts[bit] - prefix_counts[bit + 1] + 0.1)
        )
        for bit in range(4)
    ]
    actual = (
        mixer.predictors.log_odds(history, word_masks(history), branch)[0, :4]
        * LOG_ODDS_STEP
    )
    assert actual == pytest.approx(expected, abs=LOG_ODDS_STEP)


def test_byte_probabilities_sum_to_one_during_online_learning(mixer):
    data, offsets = encode_normalized_bytes(pa.array([prose("new", 1_000)] * 256))
    data[offsets[1:] - 1] = np.arange(256)
    prefix_bits = mixer.bits(mixer.code.spell(data, np.array([0, offsets[1] - 1])))
    assert (
        offsets[1]
        > context_mixing.WARMUP_NIBBLES + context_mixing.POST_WARMUP_BLOCK_NIBBLES
    )
    assert np.exp2(
        prefix_bits - mixer.bits(mixer.code.spell(data, offsets))
    ).sum() == pytest.approx(1, abs=1e-3)


def test_online_learning_and_pretraining_improve_compression(mixer):
    out_of_domain = prose(1, 2_000, "at en ir os uk".split())
    in_domain = prose("new", 30)
    assert compute_bits(mixer, out_of_domain) < 0.9 * compute_bits(
        replace(mixer, learning_rate=0), out_of_domain
    )
    assert compute_bits(mixer, in_domain) < compute_bits(
        replace(mixer, weights=np.full_like(mixer.weights, 0.25)), in_domain
    )


def test_scores_rank_texts_and_are_independent_of_other_rows(spark, mixer):
    texts = [
        prose("new", 80),
        prose("new", 80)[::-1],
        *EDGE_CASE_TEXTS,
        prose(2, 30_000),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "n_bytes bits_per_byte")
    scores = collect_sorted_rows(score_texts(docs.union(docs), mixer))[::2]
    expected_bits = [compute_bits(mixer, text) for text in texts]
    assert [row[1] for row in scores] == [len(stream_of(text)) for text in texts]
    assert [row[2] for row in scores] == pytest.approx(
        [-bits * math.log10(2) for bits in expected_bits], rel=1e-5
    )
    assert scores[0][3] < 2 < 4 < scores[1][3]


def test_empty_corpus_yields_uniform_probabilities(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["some words"])
    untrained = train_mixer(empty_df, table_bits=8)
    assert score_texts(docs, untrained).first().bits_per_byte == pytest.approx(8)
    assert score_texts(empty_df, untrained).count() == 0
    assert collect_sorted_rows(
        compute_unigram_scores(docs, count_tokens(empty_df))
    ) == [(0, 3, 0, 0)]


def test_rows_with_duplicate_or_null_ids_are_scored_separately(spark):
    rows = [
        (2, prose(1, 5)),
        (2, prose(1, 50)),
        (2, prose(1, 50)),
        (None, prose(1, 500)),
        (None, None),
    ]
    docs = with_conflicting_columns(
        create_inline_table(spark, rows, "doc_id long, text string"),
        "text_hash keys score",
    )
    actual = queries.compare_language_models(docs).orderBy("score").collect()
    assert [(row.doc_id, row.n_tokens) for row in actual] == [
        (None, 501),
        (2, 51),
        (2, 51),
        (2, 6),
        (None, 1),
    ]
    assert len({row.score for row in actual}) == 4
    assert {row.train_tokens for row in actual} == {108}


def test_small_batches_applies_only_inside_context_manager(spark):
    def count_batches():
        texts = spark.range(100, numPartitions=1).selectExpr(
            "repeat(string(id % 10), 1000) AS text"
        )
        return map_batches(
            texts,
            lambda batches: ({"rows": [batch.num_rows]} for batch in batches),
            "rows int",
        ).count()

    with small_batches(spark, 10_000):
        assert count_batches() >= 9
    assert count_batches() == 1


def test_held_out_texts_compress_nearly_as_well_as_training_texts(spark):
    scores = queries.language_model_scores(spark, data_folder("sf0.01")).toPandas()
    assert len(scores) == 1_000 and (scores.score < 0).all()
    assert (scores.train_tokens == scores[~scores.held_out].n_tokens.sum()).all()
    train_median, held_out_median = scores.groupby("held_out").bits_per_byte.median()
    assert train_median < held_out_median < 1.15 * train_median < 3


def test_log_odds_match_context_counts_and_are_zero_for_unseen_contexts(mixer):
    def iter_bit_decisions(texts):
        for data in map(stream_of, texts):
            for position, byte in enumerate(data):
                history = data[max(position - 7, 0) : position].rjust(7)
                for branch in mixer.code.paths[
                    byte, : mixer.code.lengths[byte]
                ].tolist():
                    for context in enumerate(
                        [
                            history[-2:],
                            history[-3:],
                            history[-4:],
                            history.split(b" ")[-1],
                        ]
                    ):
                        yield from (
                            (context, shift, branch >> shift) for shift in (3, 2, 1, 0)
                        )

    texts = [TRAINING_TEXTS[0], prose("new", 300)[::-1], "\0ta \0\0ne"]
    counts = Counter(iter_bit_decisions([*TRAINING_TEXTS, None]))
    odds = [
        (counts[(*key, bits)] + 0.1) / (counts[(*key, bits ^ 1)] + 0.1)
        for *key, bits in iter_bit_decisions(texts)
    ]
    streams = mixer.code.spell(*encode_normalized_bytes(pa.array(texts)))
    actual = mixer.predictors.log_odds(
        streams.history, word_masks(streams.history), streams.branches
    )
    assert np.array_equal(
        actual.ravel(), np.rint(np.log(odds) / LOG_ODDS_STEP).clip(-127, 127)
    )


def test_contexts_over_broadcast_limit_fall_back_to_join(spark, mixer, monkeypatch):
    monkeypatch.setattr(bit_predictors, "_HELD_CELLS", 100)
    monkeypatch.setattr(bit_predictors, "_BUCKET_CELLS", 30_000)
    predictors = train_mixer(
        documents(spark, [*TRAINING_TEXTS, None]), table_bits=6
    ).predictors
    assert 0 < len(predictors.head.keys) < predictors.tail.count()
    assert len(predictors.head.keys) + predictors.tail.count() == len(
        mixer.predictors.head.keys
    )

    texts = [
        TRAINING_TEXTS[0],
        prose("new", 80),
        prose("new", 80)[::-1],
        *EDGE_CASE_TEXTS,
    ]
    scores = collect_sorted_rows(
        score_texts(documents(spark, texts), replace(mixer, predictors=predictors))
    )
    assert [row[1] * row[3] for row in scores] == pytest.approx(
        [compute_bits(mixer, text) for text in texts], rel=1e-5
    )


def test_nibble_code_and_tallies_cover_all_training_bytes(mixer):
    counts = np.bincount(
        np.frombuffer(b"".join(map(stream_of, [*TRAINING_TEXTS, None])), np.uint8),
        minlength=256,
    )
    assert mixer.tallies.sum() == 4 * counts @ mixer.code.lengths
    assert np.array_equal(mixer.code.paths, NibbleCode(counts).paths)


def test_frequent_contexts_are_broadcast_once_not_serialized_per_task(
    spark, mixer, monkeypatch
):
    task_fns = []
    broadcast_values = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        bit_predictors,
        "map_batches",
        lambda *args: task_fns.append(args[1]) or map_batches(*args),
    )
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or broadcast(value),
    )
    mixer_copy = replace(mixer, predictors=replace(mixer.predictors))
    docs = documents(spark, TRAINING_TEXTS[:2])
    scores = collect_sorted_rows(score_texts(docs, mixer_copy))
    assert (
        len(cloudpickle.dumps(task_fns[0]))
        < mixer_copy.predictors.head.keys.nbytes
        + mixer_copy.predictors.head.odds.nbytes
    )
    assert (
        collect_sorted_rows(score_texts(docs, mixer_copy)) == scores
        and len(broadcast_values) == 1
    )
    mixer_copy.predictors.release()
    assert (
        collect_sorted_rows(score_texts(docs, mixer_copy)) == scores
        and len(broadcast_values) == 2
    )


def test_odds_cache_avoids_most_repeated_lookups(mixer, monkeypatch):
    lookup_counts = []
    find = bit_predictors.OddsTable.find
    monkeypatch.setattr(
        bit_predictors.OddsTable,
        "find",
        lambda *args: lookup_counts.append(len(args[1])) or find(*args),
    )
    streams = mixer.code.spell(*encode_normalized_bytes(pa.array(TRAINING_TEXTS[:1])))
    cache = bit_predictors.OddsCache(mixer.predictors.head)
    initial_odds = cache.odds(streams.history, streams.branches)[0]
    initial_lookups = sum(lookup_counts)
    assert np.array_equal(
        cache.odds(streams.history, streams.branches)[0], initial_odds
    )
    assert sum(lookup_counts) < 1.1 * initial_lookups


def test_odds_are_independent_of_slice_size_and_cache_state(mixer, monkeypatch):
    # The reversed prose and control characters are synthetic test data.
    data = encode_normalized_bytes(
        pa.array(
            [
                "\0" * 9,
                "",
                *TRAINING_TEXTS[:5],
                "",
                prose("new", 300)[::-1],
                "\0\0\0\1é ! b",
            ]
        )
    )
    unsliced = mixer.code.spell(*data)
    expected = bit_predictors.OddsCache(mixer.predictors.head, complete=False).odds(
        unsliced.history, unsliced.branches
    )
    assert len(expected[1]) > 0 and not expected[0].take(expected[1]).any()

    monkeypatch.setattr(arrays, "_SLICE_VALUES", 5)
    sliced = mixer.code.spell(*data)
    small_cache = bit_predictors.OddsCache(
        mixer.predictors.head, complete=False, bits=1
    )
    assert all(map(np.array_equal, vars(sliced).values(), vars(unsliced).values()))
    first, second = (
        small_cache.odds(sliced.history, sliced.branches) for _ in range(2)
    )
    assert all(map(np.array_equal, first, second)) and np.array_equal(
        first[0], expected[0]
    )
    assert sorted(zip(*first[1:], strict=True)) == sorted(
        zip(*expected[1:], strict=True)
    )


@pytest.mark.parametrize("bits", [1, 6, 16])
def test_value_counts_are_exact_for_any_table_size(bits):
    values = (np.random.default_rng(0).zipf(1.3, 20_000) - 2).astype(np.uint64)
    counts = arrays.ValueCounts(bits)
    for chunk in np.array_split(values, 7):
        counts.add(chunk)
    actual = zip(*(column.tolist() for column in counts.totals()), strict=True)
    assert sorted(actual) == sorted(Counter(values.tolist()).items())
