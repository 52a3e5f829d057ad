import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gaugehouse.llm import kneser_ney, queries
from gaugehouse.llm.language import (
    LanguageIdentifier,
    identify_languages,
    train_identifier,
)
from gaugehouse.sources.tables import create_inline_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, data_folder, collect_sorted_rows

LABELLED_SCHEMA = "doc_id long, lang string, text string"

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ta ne ri so ku ma".split(),
    "bb": "stro mir ne ach ül ta".split(),
    "unseen": "xy qo wz jé".split(),
}


def make_ngrams(text, order):
    padded_words = [
        " " * (order - 1) + token + " "
        for token in re.findall(r"[^\W\d_]+", text.lower())
    ]
    return [
        word[start : start + order]
        for word in padded_words
        for start in range(len(word) - order + 1)
    ]


def reference_kneser_ney(training_text, order):
    counts = {order: Counter(make_ngrams(training_text, order))}
    for length in range(order - 1, 0, -1):
        counts[length] = Counter(ngram[1:] for ngram in counts[length + 1])

    def probability(ngram):
        if not ngram:
            return 1 / kneser_ney.ALPHABET_SIZE
        context_counts = [
            count
            for other, count in counts[len(ngram)].items()
            if other[:-1] == ngram[:-1]
        ]
        discounted_count = max(counts[len(ngram)][ngram] - kneser_ney.DISCOUNT, 0)
        lower_order_prob = probability(ngram[1:])
        return (
            (
                discounted_count
                + kneser_ney.DISCOUNT * len(context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    return probability


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (n, lang, prose(n, 60, SYLLABLES[lang]))
        for n, lang in enumerate(["aa", "bb"] * 150)
    ]
    rows += [
        (900, None, prose(0, 500, SYLLABLES["unseen"])),
        (901, "digits", "123"),
        (902, "aa", None),
        rows[0],
    ]
    return train_identifier(
        with_conflicting_columns(
            create_inline_table(spark, rows, LABELLED_SCHEMA), "gram count number"
        )
    )


def test_cross_entropies_match_reference_kneser_ney(spark):
    training_texts = [prose(n, 40, SYLLABLES["bb"]) for n in range(6)]
    models = kneser_ney.estimate_models(
        create_inline_table(
            spark, [(0, "bb", text) for text in training_texts], LABELLED_SCHEMA
        ),
        order=4,
    )
    probability = reference_kneser_ney(" ".join(training_texts), 4)
    texts = [training_texts[0], "Stromir-ÜL, 12 xyz'ne", "a"]
    actual, _ = LanguageIdentifier(models, 4, np.zeros(1)).cross_entropies(
        pa.array(texts)
    )
    expected = [
        np.mean([-math.log2(probability(ngram)) for ngram in make_ngrams(text, 4)])
        for text in texts
    ]
    assert actual[:, 0] == pytest.approx(expected)


def test_pruned_model_probabilities_sum_to_one(spark):
    training_df = create_inline_table(
        spark, [(0, "aa", prose(1, 300))], LABELLED_SCHEMA
    )
    model = kneser_ney.estimate_models(training_df, order=3, max_grams=150)["aa"]
    assert len(model.gram_hashes) == 150
    for context in ("  ", " t", "ta", "zz"):
        ngrams = np.array(
            [
                [*map(ord, context), symbol]
                for symbol in range(kneser_ney.ALPHABET_SIZE)
            ],
            np.uint32,
        )
        assert model.probabilities(ngrams).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unseen_language(spark, identifier):
    labels = ["aa", "bb", "unseen"] * 30
    docs = documents(
        spark, [prose(("new", n), 30, SYLLABLES[lang]) for n, lang in enumerate(labels)]
    )
    predictions = (
        identify_languages(docs, identifier)
        .toPandas()
        .sort_values("doc_id")
        .assign(truth=labels)
    )
    known = predictions[predictions.truth != "unseen"]
    assert (
        (known.lang_pred == known.truth).all()
        and (known.score > 0.9).all()
        and known.rejected.mean() < 0.1
    )
    assert predictions[predictions.truth == "unseen"].rejected.all()


def test_handles_edge_case_and_duplicate_texts(spark, identifier):
    mostly_bb = prose(1, 1_000, SYLLABLES["aa"]) + prose(2, 200_000, SYLLABLES["bb"])
    docs = with_conflicting_columns(
        documents(spark, [None, "", "12 + 3 📦", "\u0301", mostly_bb]),
        "lang score lang_pred",
    )
    actual = collect_sorted_rows(
        identify_languages(docs.union(docs), identifier).select(
            "doc_id", "lang_pred", "score"
        )
    )
    assert (
        actual[::2]
        == actual[1::2]
        == [*((n, "und", 0) for n in range(4)), (4, "bb", 1)]
    )
    assert identify_languages(docs.limit(0), identifier).count() == 0


def test_ties_break_alphabetically_and_empty_training_set_yields_undetermined(spark):
    same_text_docs = create_inline_table(
        spark, [(1, "b", "same"), (2, "a", "same")], LABELLED_SCHEMA
    )
    for training_df, expected in [
        (same_text_docs, ("a", 0.5)),
        (same_text_docs.limit(0), ("und", 0)),
    ]:
        predictions = identify_languages(same_text_docs, train_identifier(training_df))
        assert (
            collect_sorted_rows(predictions.select("lang_pred", "score"))
            == [expected] * 2
        )


def test_held_out_accuracy_on_sample_corpus(spark):
    predictions = (
        queries.document_languages(spark, data_folder("sf0.01"))
        .toPandas()
        .merge(load_sample_table("documents"))
    )
    held_out = predictions[predictions.held_out]
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all() and held_out.rejected.mean() < 0.05


def test_join_based_scoring_matches_in_memory_scoring(spark):
    rows = [
        (n, lang, prose(n, 30, SYLLABLES[lang]))
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    training_df = create_inline_table(spark, rows, LABELLED_SCHEMA)
    docs = documents(
        spark,
        [
            *(prose("new", 3, syllables) for syllables in SYLLABLES.values()),
            *EDGE_CASE_TEXTS,
        ],
    )
    in_memory_df, joined_df = (
        identify_languages(docs, train_identifier(training_df, max_grams=size))
        for size in (10**6, 50)
    )
    assert_same_rows(joined_df.collect(), in_memory_df.collect())
