import random
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, count

from gaugehouse.functions import numbers
from gaugehouse.sources.tables import create_inline_table
from tests.support import evaluate, collect_sorted_rows


def test_parse_number_accepts_only_plain_decimals(spark):
    valid = {"12": 12.0, " -3.50 ": -3.5, "+0.1": 0.1}
    # Synthetic invalid values.
    invalid = ["1d", "12,5", "NaN", "1e3", "", "5\n", ".5", "\t5", "٣", None]
    parsed = evaluate(spark, numbers.parse_number("x"), [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_parse_billions_accepts_only_whole_billions(spark):
    texts = [
        "$12B",
        "$007B",
        "$1.5B",
        "$900M",
        "$B",
        "$3B ",
        "$3B\n",
        f"${'9' * 30}B",
        None,
    ]
    assert evaluate(spark, numbers.parse_billions("x"), texts) == [12, 7, *[None] * 7]


def test_round_half_even_matches_numpy(spark):
    rng = random.Random(1)
    values = [
        0.125,
        1.015,
        2.675,
        -0.001,
        *(rng.randrange(-(10**6), 10**6) / 1000 for _ in range(2000)),
    ]
    assert evaluate(spark, numbers.round_half_even("x", 2), values, "double") == list(
        np.round(values, 2)
    )


def test_round_half_away_from_zero(spark):
    rounded = evaluate(
        spark, numbers.round_half_away("x", 2), [0.125, -0.125, -0.001], "double"
    )
    assert [str(value) for value in rounded] == ["0.13", "-0.13", "0.0"]


def evaluate_quotients(spark, pairs, digits):
    df = create_inline_table(
        spark, pairs, "numerator decimal(38,15), denominator bigint"
    )
    quotient = numbers.exact_quotient(col("numerator"), col("denominator"), digits)
    return [row[0] for row in df.select(quotient).collect()]


def test_exact_quotient_rounds_half_even_and_distinguishes_near_ties(spark):
    row_count = 10**12
    pairs = [
        (Decimal("0.25"), 2),
        (Decimal("0.27"), 2),
        (Decimal("-0.25"), 2),
        (Decimal("0.27"), -2),
        (Decimal("0.125") * row_count + Decimal("1e-15"), row_count),
        (Decimal("1"), 0),
    ]
    expected = [*map(Decimal, ["0.12", "0.14", "-0.12", "-0.14", "0.13"]), None]
    assert evaluate_quotients(spark, pairs, 2) == expected


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.decimals(-(10**12), 10**12, places=4),
            st.integers(-2000, 2000).filter(bool),
        ),
        min_size=20,
    ),
    st.integers(0, 3),
)
def test_exact_quotient_matches_fractions(spark, pairs, digits):
    expected = [
        round(Fraction(numerator) / denominator, digits)
        for numerator, denominator in pairs
    ]
    assert evaluate_quotients(spark, pairs, digits) == expected


def test_format_percent(spark):
    formatted = evaluate(
        spark,
        numbers.format_percent("x"),
        [0.87, 0.125, 0.375, -0.001, 1.0, None],
        "double",
    )
    assert formatted == ["87%", "12%", "38%", "0%", "100%", None]


def test_format_millions(spark):
    values = [12_340_000.0, 250_000.0, 350_000.0, 1_150_000.0, -40_000.0, -2_000_000.0]
    formatted = evaluate(spark, numbers.format_millions("x"), values, "double")
    assert formatted == ["12.3M", "0.2M", "0.4M", "1.2M", "0.0M", "-2.0M"]


def evaluate_exact_means(spark, groups, digits):
    rows = [(group_id, text) for group_id, texts in enumerate(groups) for text in texts]
    parsed = create_inline_table(spark, rows, "group int, text string").withColumn(
        "value", numbers.parse_exact("text")
    )
    sums = parsed.groupBy("group").agg(
        numbers.sum_exact("value").alias("sum"), count("value").alias("n")
    )
    means = sums.select(
        "group",
        numbers.exact_quotient(numbers.exact_sum_to_decimal("sum"), col("n"), digits),
    )
    return [mean for _, mean in collect_sorted_rows(means)]


def test_exact_means_use_full_precision(spark):
    rng = random.Random(1)

    def generate_near_tie():
        trailing_digits = rng.choice(
            [
                "",
                "5",
                "4" + "9" * 25,
                "5" + "0" * 24 + "1",
                "0" * 25 + "1",
                "9" * 26 + "000",
            ]
        )
        integer_part = rng.choice([0, 7, 10**18, 10**21 - 1])
        return f" {rng.choice(['', '+', '-', '00'])}{integer_part}.{rng.randrange(4):03}{trailing_digits}"

    groups = [
        [generate_near_tie() for _ in range(rng.randint(1, 3))] for _ in range(3_000)
    ]
    groups += [["1.0014999999999998"], ["1000000000000000000", "2"]]
    actual = evaluate_exact_means(spark, groups, 3)
    assert actual == [
        round(sum(map(Fraction, texts)) / len(texts), 3) for texts in groups
    ]
    assert actual[-2:] == [Decimal("1.001"), 500_000_000_000_000_001]


@pytest.mark.parametrize(
    "text",
    ["1" + "0" * numbers.MAX_INTEGER_DIGITS, "0." + "0" * numbers.EXACT_SCALE + "1"],
)
def test_exact_mean_raises_on_too_many_digits(spark, text):
    with pytest.raises(PySparkException, match="too many digits"):
        evaluate_exact_means(spark, [[text]], 3)
