"""Document quality rules: text metrics are computed once, and policies are evaluated on a bitmask of failed rules.

``build_rule_ledger`` is the only step that reads text. Persist its output so that policies and ablations only need a
few numeric columns per document.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from gaugehouse.llm.arrays import (
    factorize,
    segment_max,
    run_offsets,
    segment_ids,
    segment_sum,
    string_bytes,
)
from gaugehouse.llm.texts import Columns, TokenizedTexts, apply_text_udf, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3

METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among SYMBOLS",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words inside a window of REPEAT_WINDOW words that occurs twice or more",
    "n_lines": "lines with a word",
    "dup_line_bytes": "bytes in the lines that n_dup_lines counts",
    "n_bytes": "bytes of the text",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
    "n_letter_words": "words with a letter",
    "n_capital_words": "words of two or more characters whose letters are all capitals",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the commonest word",
}


@dataclass(frozen=True)
class Rule:
    """A named SQL failure condition over the ``METRICS`` columns, with its bit position in the failure bitmask.

    Persisted ledgers depend on the bit positions: assign a new bit when a rule changes, and never reuse a retired bit.
    """

    bit: int
    name: str
    fails_when: str


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule(3, "odd_word_length", "word_chars < 2 * n_words OR word_chars > 12 * n_words"),
    Rule(
        4,
        "repeated_lines",
        "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_bytes > 30 * n_bytes",
    ),
    Rule(5, "few_letters", "100 * n_letter_words < 70 * n_words"),
    Rule(6, "shouting", "100 * n_capital_words > 50 * n_words"),
    Rule(7, "one_word_dominates", "100 * top_word_count > 25 * n_words"),
    Rule(8, "mostly_bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule(9, "trailing_ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule(10, "small_vocabulary", "n_distinct_words < 2 * sqrt(n_words)"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned filter policy that drops documents failing any ``fatal`` rule or too many ``warnings`` rules."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated_warnings: int = 1
    rules: tuple[Rule, ...] = RULES

    def keeps(self, failures: Column) -> Column:
        """Return whether a document with this failure bitmask passes the policy."""
        fatal_bits, warning_bits = (
            failures.bitwiseAND(rule_mask(names, self.rules))
            for names in (self.fatal, self.warnings)
        )
        return (fatal_bits == 0) & (bit_count(warning_bits) <= self.tolerated_warnings)


BASE_POLICY = Policy("1", fatal=("too_short", "repeated_phrases"))
CURRENT_POLICY = Policy(
    "2",
    fatal=(
        *BASE_POLICY.fatal,
        "many_symbols",
        "odd_word_length",
        "repeated_lines",
        "few_letters",
        "shouting",
    ),
    warnings=(
        "one_word_dominates",
        "mostly_bullets",
        "trailing_ellipses",
        "small_vocabulary",
    ),
)


def rule_mask(names: Sequence[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask of the named rules. Raise ``ValueError`` for unknown names."""
    masks = {rule.name: 1 << rule.bit for rule in rules}
    if unknown := set(names) - set(masks):
        raise ValueError(f"unknown quality rules: {sorted(unknown)}")
    return sum(masks[name] for name in set(names))


def build_rule_ledger(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``doc_id``, the ``METRICS`` columns and a ``failures`` bitmask of failed rules, without a shuffle.

    Each input row produces one output row, including duplicates, and other columns are ignored. Null text is treated
    as empty and fails only ``too_short``. Long texts are never truncated.
    """
    return _evaluate_rules(docs, col("doc_id").cast("long"), rules)


def filter_by_policy(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns. Rows are evaluated independently, without a shuffle."""
    evaluated = _evaluate_rules(docs, struct("*").alias("row"), policy.rules)
    return evaluated.filter(policy.keeps(col("failures"))).select("row.*")


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add or overwrite the ledger's ``kept``, ``failed_rules`` (all failed rule names) and ``policy_version``."""
    failures = col("failures")
    failed_rule_names = [
        when(failures.bitwiseAND(1 << rule.bit) != 0, rule.name)
        for rule in policy.rules
    ]
    policy_columns = {
        "kept": policy.keeps(failures),
        "failed_rules": array_compact(array(*failed_rule_names)),
        "policy_version": lit(policy.version),
    }
    return ledger.withColumns(policy_columns)


def compute_rule_ablations(
    ledger: DataFrame, policy: Policy = CURRENT_POLICY
) -> DataFrame:
    """Return one row per rule with its impact under the policy. All counts are zero for an empty ledger.

    ``failing_docs`` fail the rule, and ``sole_failures`` fail only that rule. ``regained_docs`` and ``regained_words``
    count what would additionally pass if the rule were disabled. The ledger is pre-aggregated by failure bitmask.
    """
    counts_by_mask = ledger.groupBy("failures").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    failures = col("failures")

    def sum_if(col_name: str, condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col(col_name))), lit(0))

    def summarize_rule(rule: Rule) -> Column:
        mask = 1 << rule.bit
        is_regained = policy.keeps(failures.bitwiseAND(~mask)) & ~policy.keeps(failures)
        return struct(
            lit(rule.name).alias("rule"),
            sum_if("docs", failures.bitwiseAND(mask) != 0).alias("failing_docs"),
            sum_if("docs", failures == mask).alias("sole_failures"),
            sum_if("docs", is_regained).alias("regained_docs"),
            sum_if("words", is_regained).alias("regained_words"),
        )

    return counts_by_mask.agg(
        array(*map(summarize_rule, policy.rules)).alias("effects")
    ).select(inline("effects"))


def compare_policies(ledger: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words by their outcome under two policies, with the bitwise OR of their failure bitmasks."""
    failures = col("failures")
    return ledger.groupBy(
        old.keeps(failures).alias("kept_before"),
        new.keeps(failures).alias("kept_after"),
    ).agg(
        count("*").alias("docs"),
        F.sum("n_words").alias("words"),
        bit_or(failures).alias("failures"),
    )


def _evaluate_rules(
    docs: DataFrame, passthrough_col: Column, rules: Sequence[Rule]
) -> DataFrame:
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("each rule needs a bit of its own, from 0 to 62")
    metrics = apply_text_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in METRICS)
    )
    with_metrics = (
        docs.select(passthrough_col, metrics.alias("measures"))
        .select("*", "measures.*")
        .drop("measures")
    )
    failure_bits = (
        when(expr(rule.fails_when), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return with_metrics.withColumn(
        "failures", reduce(operator.add, failure_bits, lit(0).cast("long"))
    )


def _compute_metrics(texts: pa.Array) -> Columns:
    words = split_words(texts)
    return {
        **_compute_word_metrics(words),
        **_compute_repetition_metrics(words),
        **_compute_line_metrics(texts),
    }


def _compute_word_metrics(words: TokenizedTexts) -> Columns:
    data, offsets = string_bytes(words.vocabulary)
    lengths = np.asarray(pc.utf8_length(words.vocabulary))
    return {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_symbols": words.total(segment_sum(np.isin(data, list(SYMBOLS)), offsets)),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\pL")
        ),
        "n_capital_words": words.total(
            np.asarray(pc.utf8_is_upper(words.vocabulary)) & (lengths > 1)
        ),
    }


def _compute_repetition_metrics(words: TokenizedTexts) -> Columns:
    """Compute repetition metrics per text. N-grams are compared exactly, by factorizing one more word at each step."""
    text_idx = words.owners
    vocab_size = len(words.vocabulary)
    ngram_codes, distinct_keys = factorize(text_idx * vocab_size + words.codes)
    metrics = {
        "n_distinct_words": np.bincount(
            distinct_keys // max(vocab_size, 1), minlength=len(words.counts)
        ),
        "top_word_count": segment_max(
            np.bincount(ngram_codes)[ngram_codes], words.offsets
        ),
    }
    for step in range(1, REPEAT_WINDOW):
        ngram_codes, _ = factorize(ngram_codes[:-1] * vocab_size + words.codes[step:])
    starts = np.flatnonzero(
        text_idx[: len(ngram_codes)] == text_idx[REPEAT_WINDOW - 1 :]
    )
    ngram_codes = ngram_codes[starts]
    repeat_starts = starts[np.bincount(ngram_codes)[ngram_codes] > 1]
    in_repeated_ngram = np.zeros(len(text_idx), bool)
    for step in range(REPEAT_WINDOW):
        in_repeated_ngram[repeat_starts + step] = True
    return metrics | {"n_repeat_words": segment_sum(in_repeated_ngram, words.offsets)}


def _compute_line_metrics(texts: pa.Array) -> Columns:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = run_offsets(np.asarray(line_lists.value_lengths()))
    trimmed = pc.ascii_trim_whitespace(lines)
    has_word = np.asarray(pc.binary_length(trimmed)) > 0
    line_keys = (
        segment_ids(offsets) * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = has_word.copy()
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = False
    return {
        "n_lines": segment_sum(has_word, offsets),
        "n_dup_lines": segment_sum(is_duplicate, offsets),
        "dup_line_bytes": segment_sum(
            is_duplicate * np.asarray(pc.binary_length(lines)), offsets
        ),
        "n_bytes": np.asarray(pc.binary_length(texts)),
        "n_bullet_lines": segment_sum(
            np.asarray(pc.match_substring_regex(trimmed, "^[-*•‣◦▪]")), offsets
        ),
        "n_ellipsis_lines": segment_sum(
            np.asarray(pc.match_substring_regex(trimmed, r"(\.\.\.|…)$")), offsets
        ),
    }
