import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from gaugehouse.functions.metrics import conditional_rate, total
from gaugehouse.operators import aggregates, reshape
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows


@pytest.fixture
def readings(spark):
    rows = [
        ("a", 10, 1.0),
        ("a", 10, 2.0),
        ("a", 2, 4.0),
        ("b", 1, None),
        ("b", None, 8.0),
        (None, 2, 16.0),
    ]
    return create_inline_table(spark, rows, "site string, week int, value double")


def test_summarize_keeps_null_keys_and_sum_numeric_drops_them(readings):
    measures = {"total": total("value")}
    assert collect_sorted_rows(aggregates.summarize(readings, ["week"], measures)) == [
        (None, 8),
        (1, 0),
        (2, 20),
        (10, 3),
    ]
    assert collect_sorted_rows(aggregates.sum_numeric(readings, ["week"])) == [
        (1, 0),
        (2, 20),
        (10, 3),
    ]


def test_subtotals_distinguish_null_keys_from_rolled_up_keys(readings):
    grouping_sets = {"cell": ["site", "week"], "week": ["week"]}
    subtotals = aggregates.compute_subtotals(
        readings.filter("week = 2"), grouping_sets, {"total": total("value")}
    )
    assert collect_sorted_rows(subtotals) == [
        ("cell", None, 2, 16),
        ("cell", "a", 2, 4),
        ("week", None, 2, 20),
    ]


def test_null_handling_in_counts_and_shares(readings):
    assert collect_sorted_rows(aggregates.category_shares(readings, "site")) == [
        ("a", 3, 0.6),
        ("b", 2, 0.4),
    ]
    assert collect_sorted_rows(aggregates.top_k_frequent(readings, "week", 2)) == [
        (1, 2, 2),
        (2, 10, 2),
    ]
    assert readings.agg(aggregates.count_unique("site")).first()[0] == 3


def test_conditional_rate_counts_null_outcomes_in_denominator(readings):
    is_large = col("value") > 3
    rates = readings.agg(
        conditional_rate(is_large, col("site") == "b"),
        conditional_rate(is_large, col("site") == "z"),
    )
    assert collect_sorted_rows(rates) == [(50.0, None)]


def test_arg_max_breaks_ties_by_lowest_label(readings):
    assert collect_sorted_rows(aggregates.arg_max(readings, "value", "week")) == [
        (1.0, 10)
    ]
    assert collect_sorted_rows(
        aggregates.arg_max(readings.limit(0), "site", "value")
    ) == [(None, None)]


def test_count_by_band_includes_empty_bands(readings):
    counts = aggregates.count_by_band(
        readings, "week", {"low": (1, 2), "middle": (3, 9), "high": (10, 10)}
    )
    assert collect_sorted_rows(counts) == [("high", 2), ("low", 3), ("middle", 0)]


def test_share_is_null_when_parent_total_is_zero(spark):
    months = create_inline_table(
        spark,
        [(1, 1, 1), (1, 2, 3), (2, 1, 5), (2, 2, -5)],
        "year int, month int, n int",
    )
    shares = aggregates.compute_share_of_parent(months, ["year"], ["month"], "n")
    assert [row[-1] for row in collect_sorted_rows(shares)] == [25, 75, None, None]


def test_pivot_sum_orders_columns_numerically_and_fills_zeros(readings):
    wide = reshape.pivot_sum(readings, ["site"], "week", "value")
    assert wide.columns == ["site", "2", "10"]
    assert collect_sorted_rows(wide) == [(None, 16, 0), ("a", 4, 3)]


def test_pivot_values_rejects_duplicate_keys(readings):
    with pytest.raises(PySparkException, match="DUPLICATED_MAP_KEY"):
        reshape.pivot_values(readings, ["site"], "week", "value").collect()


def test_melt_reverses_pivot_and_preserves_nulls(readings):
    wide = reshape.pivot_values(readings, ["site"], "week", "value", levels=[2])
    assert collect_sorted_rows(reshape.melt(wide, ["site"], ["2"])) == [
        (None, "2", 16),
        ("a", "2", 4),
        ("b", "2", None),
    ]
    assert reshape.melt(wide, ["site"], []).count() == 0


def test_exceeding_column_limit_raises_instead_of_truncating(readings, monkeypatch):
    monkeypatch.setattr(reshape, "MAX_GENERATED_COLUMNS", 2)
    with pytest.raises(ValueError, match="more than 2 different values of week"):
        reshape.column_levels(readings, "week")


def test_union_matches_columns_by_name(spark):
    tables = {
        "old": create_inline_table(spark, [(1, 2)], "a int, b int"),
        "new": create_inline_table(spark, [(3,), (3,)], "b int"),
    }
    assert collect_sorted_rows(reshape.union_with_source_label(tables, "source")) == [
        ("new", None, 3),
        ("new", None, 3),
        ("old", 1, 2),
    ]
