import random
from collections import Counter

import pytest

from gaugehouse.llm import quality, queries
from gaugehouse.llm.quality import BASE_POLICY, CURRENT_POLICY, Policy, Rule
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_sample_table,
    with_conflicting_columns,
    words_of,
)
from tests.support import data_folder, get_physical_plan, collect_sorted_rows

BASE_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
    "top_word_count",
)

CLEAN_TEXT = prose(1, 120)

# Deliberately corrupted texts, keyed by the rules each is expected to fail.
TEXTS_BY_FAILED_RULES = {
    (): CLEAN_TEXT,
    ("too_short",): prose(2, 49),
    ("many_symbols",): CLEAN_TEXT.replace(" ", "## "),
    ("shouting",): CLEAN_TEXT.upper(),
    ("repeated_phrases", "repeated_lines"): f"{CLEAN_TEXT}\n{CLEAN_TEXT}",
    ("few_letters",): " ".join(map(str, range(100, 200))),
    ("mostly_bullets",): "- " + CLEAN_TEXT.replace("\n", "\n- "),
    ("mostly_bullets", "trailing_ellipses"): "- " + CLEAN_TEXT.replace("\n", "..\n- "),
}


def reference_metrics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    repetition_metrics = (
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(set(words)),
        max(Counter(words).values(), default=0),
    )
    return len(words), sum(map(len, words)), num_symbols, *repetition_metrics


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices("aab#é  \n", k=rng.randrange(60))) for _ in range(400)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, "x x x x", "x x x", prose(3, 450_000)]
    ledger = quality.build_rule_ledger(
        with_conflicting_columns(documents(spark, texts), "n_words failures")
    )
    assert collect_sorted_rows(ledger.select("doc_id", *BASE_METRICS)) == [
        (n, *reference_metrics(text)) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize("texts", [[], [None], ["a"], ["a b"]])
def test_handles_small_inputs_and_duplicate_rows(spark, texts):
    docs = documents(spark, texts)
    verdicts = quality.apply_policy(quality.build_rule_ledger(docs.union(docs)))
    assert collect_sorted_rows(verdicts.select("kept", *BASE_METRICS)) == [
        (False, *reference_metrics(text)) for text in texts * 2
    ]


def test_rule_failures_are_flagged_and_evaluated_by_policy(spark):
    ledger = quality.build_rule_ledger(
        documents(spark, list(TEXTS_BY_FAILED_RULES.values()))
    )
    verdicts = quality.apply_policy(ledger).orderBy("doc_id").collect()
    assert [tuple(row.failed_rules) for row in verdicts] == list(TEXTS_BY_FAILED_RULES)
    assert [row.doc_id for row in verdicts if row.kept] == [0, 6]
    changes = quality.compare_policies(ledger, BASE_POLICY, CURRENT_POLICY).select(
        "kept_before", "kept_after", "docs"
    )
    assert collect_sorted_rows(changes) == [
        (False, False, 2),
        (True, False, 4),
        (True, True, 2),
    ]


def test_ablations_report_impact_per_rule(spark):
    ledger = quality.build_rule_ledger(
        documents(spark, list(TEXTS_BY_FAILED_RULES.values()))
    )
    ablations = {
        row.rule: tuple(row)[1:]
        for row in quality.compute_rule_ablations(ledger).collect()
    }
    assert ablations["too_short"] == (1, 1, 1, 49)
    assert ablations["repeated_lines"] == (1, 0, 0, 0)
    assert ablations["mostly_bullets"] == (2, 1, 1, 130)
    assert {
        row.failing_docs
        for row in quality.compute_rule_ablations(ledger.limit(0)).collect()
    } == {0}


def test_rejects_invalid_rules_and_policies(spark):
    docs = documents(spark, [])
    with pytest.raises(ValueError, match="bit of its own"):
        quality.build_rule_ledger(docs, [Rule(0, "a", "true"), Rule(0, "b", "true")])
    with pytest.raises(ValueError, match="misspelt"):
        quality.apply_policy(
            quality.build_rule_ledger(docs), Policy("3", fatal=("misspelt",))
        )


def test_verdicts_match_sample_labels_without_shuffle(spark):
    verdicts = queries.quality_verdicts(spark, data_folder("sf0.01"))
    assert "Exchange" not in get_physical_plan(verdicts)
    result = verdicts.toPandas().merge(load_sample_table("labels"))
    assert not result[result.base_failed].kept.any()
    long_docs = result[result.n_words >= 50]
    assert (long_docs.kept == long_docs.quality).mean() > 0.98
