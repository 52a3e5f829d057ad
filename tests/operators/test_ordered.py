import random

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from gaugehouse.operators import ordered
from gaugehouse.operators.ranking import descending, sort_keys
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def amounts(spark):
    rng = random.Random(1)
    groups = ["hot"] * 12 + [None] * 6 + list("abcdefgxyz")
    rows = [
        (rng.choice(groups), step, rng.choice([None, -3, 1, 8])) for step in range(600)
    ]
    rng.shuffle(rows)
    return create_inline_table(spark, rows, "site string, step int, amount bigint")


def test_row_numbers_match_global_window(amounts):
    tied = amounts.drop("step")
    order_by = ["site", descending("amount")]
    expected = tied.select(row_number().over(Window.orderBy(sort_keys(order_by))), "*")
    assert collect_sorted_rows(
        ordered.number_rows(tied, order_by)
    ) == collect_sorted_rows(expected)


def test_row_numbers_are_stable_under_downstream_filters_and_projections(amounts):
    numbered = ordered.number_rows(amounts, ["step"])
    filtered = numbered.where(col("site") == "hot")
    assert all(row.row_num == row.step + 1 for row in filtered.collect())
    assert collect_sorted_rows(numbered.select("row_num").coalesce(1)) == [
        (number,) for number in range(1, 601)
    ]


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates = spark.range(8_000, numPartitions=32).select(lit("same").alias("key"))
    partition_sizes = (
        ordered.number_rows(duplicates, ["key"]).groupBy(spark_partition_id()).count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] <= 2_000


@pytest.mark.parametrize("by", [[], ["site"]])
def test_running_totals_match_window_sum(amounts, by):
    amount = coalesce("amount", lit(0))
    window = Window.partitionBy(*by)
    expected = amounts.select(
        "*", F.sum(amount).over(window.orderBy("step")), F.sum(amount).over(window)
    )
    actual = ordered.running_total(
        amounts, "amount", ["step"], "so_far", by, total_name="whole"
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


def test_back_fill_propagates_across_all_null_partitions(spark):
    sparse_values = {5: "a", 450: "", 451: "c"}
    rows = [
        (key, sparse_values.get(key), key if key % 7 == 0 else None, None)
        for key in range(600)
    ]
    reversed_df = create_inline_table(
        spark, rows[::-1], "key int, a string, b int, c int"
    )
    filled = ordered.back_fill(reversed_df, ["a", "b", "c"], "key")
    expected = pd.DataFrame(rows).convert_dtypes().astype({3: "Int64"}).bfill()
    assert collect_sorted_rows(filled) == [
        tuple(None if pd.isna(value) else value for value in row)
        for row in expected.to_numpy()
    ]


def test_empty_input_returns_no_rows(amounts):
    empty = amounts.limit(0)
    assert ordered.number_rows(empty, ["step"]).count() == 0
    assert ordered.running_total(empty, "amount", ["step"], "so_far").count() == 0
    assert ordered.back_fill(empty, ["amount"], "step").count() == 0
