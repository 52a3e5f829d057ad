"""Test how joins distribute rows across tasks in the library's Spark session, with AQE and broadcast joins enabled."""

from pyspark.sql.functions import col, raise_error, spark_partition_id

from gaugehouse.operators import joins
from gaugehouse.sources.tables import create_inline_table


def rows_per_task(df):
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def make_duplicate_keys_df(spark, value_column, num_keys, rows_per_key):
    return spark.range(num_keys * rows_per_key).select(
        (col("id") % num_keys).alias("key"), col("id").alias(value_column)
    )


def make_many_to_many_join(spark, num_keys, rows_per_key):
    details = [
        make_duplicate_keys_df(spark, name, num_keys, rows_per_key)
        for name in ("stop", "incident")
    ]
    return joins.join_many_to_many(
        make_duplicate_keys_df(spark, "day", num_keys, 1), details, ["key"], "left"
    )


def test_single_hot_key_fanout_is_distributed_across_tasks(spark):
    partition_sizes = rows_per_task(make_many_to_many_join(spark, 1, 6_000))
    assert sum(partition_sizes) == 36_000_000
    assert max(partition_sizes) <= sum(partition_sizes) / 4


def test_fanout_of_medium_sized_keys_is_distributed_across_tasks(spark):
    for num_keys, rows_per_key in [(10, 1_900), (40, 950)]:
        partition_sizes = rows_per_task(
            make_many_to_many_join(spark, num_keys, rows_per_key)
        )
        assert sum(partition_sizes) == num_keys * rows_per_key**2
        assert max(partition_sizes) <= sum(partition_sizes) / 4


def test_small_lookup_join_does_not_sample_fact_table(spark):
    failing_facts = spark.range(10).select(
        raise_error(col("id").cast("string")).cast("int").alias("key")
    )
    labels = create_inline_table(spark, [(1, "a")], "key int, label string")
    assert joins.lookup_join(failing_facts, labels, ["key"]).columns == ["key", "label"]
