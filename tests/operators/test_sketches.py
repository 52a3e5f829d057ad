import pytest
from pyspark.sql.functions import col, lit, when

from gaugehouse.operators import sketches
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows, count_tasks_per_stage


def test_approx_quantiles_stay_within_rank_error_bound(spark):
    df = spark.range(200_000, numPartitions=16).withColumn(
        "group", lit(None).cast("string")
    )
    for _, permille, n, estimate in sketches.approx_quantiles(
        df, "id", ["group"], [25, 500, 975]
    ).collect():
        assert n == 200_000
        assert abs(estimate - permille * 200) <= n / sketches.QUANTILE_ACCURACY + 1


def test_approx_distinct_total_does_not_double_count_overlapping_groups(spark):
    df = spark.range(90_000).select(
        (col("id") % 2).cast("string").alias("half"), (col("id") % 30_001).alias("x")
    )
    counts = collect_sorted_rows(
        sketches.approx_distinct(df, "half", {"different": ["x"]})
    )
    assert [row[:2] for row in counts] == [
        ("0", 45_000),
        ("1", 45_000),
        ("all", 90_000),
    ]
    assert [row[2] for row in counts] == pytest.approx([30_001] * 3, rel=0.03)


def test_approx_distinct_distinguishes_null_positions_in_composite_keys(spark):
    df = create_inline_table(
        spark,
        [("g", "a", None), ("g", None, "a"), ("g", None, None)],
        "g string, x string, y string",
    )
    assert collect_sorted_rows(
        sketches.approx_distinct(df, "g", {"pairs": ["x", "y"]})
    ) == [("all", 3, 3), ("g", 3, 3)]


def test_heavy_hitters_are_exact_at_threshold(spark):
    row_id = col("id")
    key = (
        when(row_id < 30_000, -1)
        .when(row_id < 31_000, -2)
        .when(row_id < 31_999, -3)
        .otherwise(row_id)
    )
    df = spark.range(100_000).select(key.alias("key"))
    assert collect_sorted_rows(sketches.find_heavy_hitters(df, ["key"], 0.01)) == [
        (-2, 1_000),
        (-1, 30_000),
    ]
    assert sketches.find_heavy_hitters(df.limit(0), ["key"], 0.01).count() == 0


@pytest.mark.parametrize("kind", ["quantiles", "distinct"])
def test_sketches_preserve_scan_parallelism(spark, kind):
    df = spark.range(6_000, numPartitions=60).withColumn("group", lit("g"))
    summaries = {
        "quantiles": sketches.approx_quantiles(df, "id", ["group"], [500]),
        "distinct": sketches.approx_distinct(df, "group", {"ids": ["id"]}),
    }
    assert max(count_tasks_per_stage(spark, summaries[kind].collect)) == 60
