"""Toxicity classifier tests. The insults are synthetic test data."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from gaugehouse.llm import boosting, queries
from gaugehouse.llm.corpus import in_fold
from gaugehouse.llm.toxicity import score_toxicity, train_toxicity
from gaugehouse.llm.toxicity_features import (
    Lexicon,
    extract_dense_features,
    tokenize_and_normalize,
)
from gaugehouse.sources.tables import create_inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import data_folder, collect_sorted_rows

EMPTY_LEXICON = Lexicon(np.zeros(0, np.uint64), np.zeros(0))


def insulting(seed, words=52):
    """Embed two words with the same synthetic toxic stem and rarely repeated random suffixes in benign text."""
    suffixes = [
        "".join(random.Random(seed + offset).choices("aeiklmnorstu", k=2))
        for offset in (0, 1)
    ]
    return f"{prose(seed, words // 2)} zorblax{suffixes[0]} zorblax{suffixes[1]} {prose(-seed, words // 2)}"


@pytest.fixture(scope="module")
def labelled(spark):
    texts = [
        (insulting if n % 5 == 0 else prose)(n, 6 ** (n % 4 + 1)) for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (1, None),
        (5, 0),
        (None, 1),
        (999, 1),
    ]
    return documents(spark, texts), create_inline_table(
        spark, labels, "doc_id long, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    docs, labels = labelled
    return train_toxicity(
        with_conflicting_columns(docs.union(docs), "toxic fold"),
        with_conflicting_columns(labels, "text"),
    )


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((3_000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(int)
    trees = boosting.fit_trees(features[:2_000], labels[:2_000])
    assert ((trees.margins(features[2_000:]) > 0) == labels[2_000:]).mean() > 0.95


def test_isotonic_regression_matches_max_min_formula():
    rng = np.random.default_rng(1)
    margins = rng.integers(0, 15, 200)
    labels = rng.random(200) < margins / 15

    def mean_label(low, high):
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(min(mean_label(low, high) for high in range(i, 15)) for low in range(i + 1))
        for i in range(15)
    ]
    assert boosting.fit_isotonic(margins, labels)(np.arange(15)) == pytest.approx(
        expected
    )


def test_obfuscated_words_are_normalized_and_flagged():
    tokens = tokenize_and_normalize(
        pa.array(["1d10t I.D.I.O.T. «Idiot!» lo$er 2024 e-mail"])
    )
    assert tokens.plain.to_pylist() == [
        "idiot",
        "idiot",
        "idiot",
        "loser",
        "2024",
        "e-mail",
    ]
    assert tokens.obfuscated.tolist() == [True, True, False, True, False, False]


def test_features_capture_second_person_context_without_leaking_across_rows():
    texts = [
        "you idiot a b c d e f",
        "idiot a b c d e f you",
        "idiot",
        *(text or "" for text in EDGE_CASE_TEXTS),
    ]
    batch_features = extract_dense_features(pa.array(texts), EMPTY_LEXICON)
    assert (batch_features[0] >= batch_features[1]).all() and (
        batch_features[0] > batch_features[1]
    ).any()
    assert np.array_equal(
        batch_features,
        np.vstack(
            [extract_dense_features(pa.array([text]), EMPTY_LEXICON) for text in texts]
        ),
    )


def test_detects_unseen_variants_at_any_position_without_flagging_edge_cases(
    spark, model
):
    toxic_texts = [
        insulting(1_000),
        "Z0rblaxery and ZORBLAXING",
        f"{prose(1, 400_000)} {' zorblaxish zorblaxer' * 500}",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*toxic_texts, prose(1_001, 52), *EDGE_CASE_TEXTS]),
        "score toxic",
    )
    scores = [
        score
        for _, score in collect_sorted_rows(score_toxicity(docs.union(docs), model))
    ]
    assert scores[::2] == scores[1::2]
    assert all(0.5 < score <= 1 for score in scores[:6]) and all(
        0 <= score < 0.3 for score in scores[6:]
    )
    assert score_toxicity(docs.limit(0), model).count() == 0


def test_predictions_are_independent_of_held_out_labels_and_partitioning(labelled):
    docs, labels = labelled
    is_held_out = in_fold(queries.HELD_OUT_FOLD, queries.CLASSIFIER_FOLDS)
    flipped_labels = labels.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    expected = collect_sorted_rows(queries.classify_toxicity(docs, labels))
    assert (
        collect_sorted_rows(queries.classify_toxicity(docs.coalesce(1), flipped_labels))
        == expected
    )


@pytest.mark.parametrize("usable", ["false", "toxic = 0"])
def test_scores_are_near_zero_without_toxic_training_examples(labelled, usable):
    docs, labels = labelled
    assert (
        score_toxicity(docs, train_toxicity(docs, labels.where(usable)))
        .agg(F.max("score"))
        .first()[0]
        < 0.01
    )


def test_held_out_accuracy_on_sample_corpus(spark):
    result = (
        queries.toxicity_scores(spark, data_folder("sf0.1"))
        .toPandas()
        .merge(load_sample_table("labels", "sf0.1"))
    )
    held_out = result[result.held_out]
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.9
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.01
