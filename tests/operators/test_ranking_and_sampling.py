from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from gaugehouse.functions.dates import MONTH_NAMES
from gaugehouse.operators import ranking, sampling
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows


def ids(df):
    return sorted(row.id for row in df.collect())


def test_top_k_puts_nulls_last_in_both_directions(spark):
    df = create_inline_table(spark, [(2,), (None,), (1,), (2,)], "x int")
    assert collect_sorted_rows(ranking.top_k(df, 2, ["x"], "position")) == [
        (1, 1),
        (2, 2),
    ]
    largest = ranking.top_k(df, 9, [ranking.descending("x")], "position")
    assert collect_sorted_rows(largest) == [(1, 2), (2, 2), (3, 1), (4, None)]


def test_by_levels_sorts_in_category_order(spark):
    months = create_inline_table(
        spark, [("Smarch",), ("April",), ("January",)], "month string"
    )
    ordered = months.orderBy(ranking.by_levels("month", MONTH_NAMES))
    assert [row.month for row in ordered.collect()] == ["January", "April", "Smarch"]


@pytest.mark.parametrize(("skipped", "kept"), [(0, [0, 10, 20]), (2, [20]), (5, [])])
def test_skip_rows_drops_leading_rows(spark, skipped, kept):
    assert ids(ranking.skip_rows(spark.range(0, 30, 10), skipped, "id")) == kept


def test_skip_rows_drops_leading_rows_per_group(spark):
    assert ids(
        ranking.skip_rows(
            spark.range(5).withColumn("late", col("id") > 0), 2, "id", ["late"]
        )
    ) == [3, 4]


def test_top_k_per_group_merges_results_across_partitions(spark):
    df = spark.range(900, numPartitions=9).withColumn(
        "group", when(col("id") > 1, col("id") % 2)
    )
    assert ids(
        ranking.top_k_per_group(df, ["group"], 3, [ranking.descending("id")])
    ) == [0, 1, *range(894, 900)]


def test_deduplication_keeps_highest_precedence_row_intact(spark):
    rows = [
        ("a", 1, None, "old"),
        ("a", 2, None, None),
        ("a", None, 9, "undated"),
        ("b", 1, 1, "x"),
        ("b", 1, 1, "y"),
    ]
    df = create_inline_table(
        spark, rows, "key string, version int, size int, note string"
    )
    deduplicated = ranking.deduplicate_by_precedence(df, ["key"], ["version", "size"])
    assert collect_sorted_rows(deduplicated) == [("a", 2, None, None), ("b", 1, 1, "y")]


@pytest.mark.parametrize("n", [0, 1, 700, 2_000, 2_001])
def test_count_based_sampling_matches_top_k_sampling(spark, n):
    df = spark.range(2_000)
    count_based_ids = ids(sampling.sample_n(df, n, "id", seed=1, top_k_limit=0))
    assert count_based_ids == ids(sampling.sample_n(df, n, "id", seed=1, top_k_limit=n))
    assert len(set(count_based_ids)) == min(n, 2_000)


def test_sampling_is_uniform_deterministic_and_seed_dependent(spark):
    df = spark.range(20_000)
    sample = ids(sampling.sample_n(df, 2_000, "id", seed=1))
    assert sample == ids(sampling.sample_n(df.repartition(7), 2_000, "id", seed=1))
    assert all(
        150 < count < 250 for count in Counter(key // 2_000 for key in sample).values()
    )
    assert (
        150
        < len(set(sample) & set(ids(sampling.sample_n(df, 2_000, "id", seed=2))))
        < 250
    )


def test_groups_are_sampled_independently(spark):
    df = spark.range(1_000).withColumn("large", col("id") >= 4)
    sample = sampling.sample_per_group(df, ["large"], 10, "id", seed=1)
    assert collect_sorted_rows(sample.groupBy("large").count()) == [
        (False, 4),
        (True, 10),
    ]
    assert ids(sample) == ids(
        sampling.sample_per_group(df.repartition(3), ["large"], 10, "id", seed=1)
    )
