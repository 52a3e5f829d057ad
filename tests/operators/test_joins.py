import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, when

from gaugehouse.operators import joins, skew
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def make_skewed_df(spark, value_column, num_rows, hot_keys, seed):
    """Build a skewed DataFrame in which ``hot_keys`` account for about half of the rows."""
    rng = random.Random(seed)
    keys = [
        rng.choice(hot_keys if rng.random() < 0.5 else [None, *range(30)])
        for _ in range(num_rows)
    ]
    return create_inline_table(
        spark,
        [(key, rng.randrange(num_rows)) for key in keys],
        f"key int, {value_column} int",
    )


def test_only_keys_above_row_threshold_are_hot(spark):
    df = spark.range(90_000).select(
        when(col("id") % 3 > 0, col("id")).alias("key"), "id"
    )
    assert skew.find_hot_keys(df, ["key"], rows_per_task=60_000) is None
    hot_keys = skew.find_hot_keys(df, ["key"], rows_per_task=1_000)
    assert [row.key for row in hot_keys.blocks.collect()] == [None]
    block_sizes = hot_keys.scatter(df, "block").groupBy("key", "block").count()
    max_block_size, total_rows = block_sizes.agg(F.max("count"), F.sum("count")).first()
    assert max_block_size < 1_300
    assert total_rows == 90_000


def test_salting_distributes_duplicate_rows(spark):
    duplicates = spark.range(6_400, numPartitions=64).select(lit("same").alias("key"))
    salted = skew.find_hot_keys(duplicates, ["key"], rows_per_task=800).scatter(
        duplicates, "block"
    )
    assert salted.groupBy("block").count().agg(F.max("count")).first()[0] < 2_000


def test_salt_hash_is_stable_across_recomputation(spark):
    first_attempt = spark.range(100, numPartitions=4).withColumn("mean", col("id") / 3)
    recomputed = first_attempt.withColumn(
        "mean", col("mean") * (1 + 1e-15)
    ).sortWithinPartitions(desc("id"))
    before, after = (
        collect_sorted_rows(df.select("id", skew.salt_hash(df)))
        for df in (first_attempt, recomputed)
    )
    assert before == after


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, how):
    facts = make_skewed_df(spark, "fact", 400, [1, 2, None], seed=1)
    lookup = create_inline_table(
        spark,
        [(1, "a"), (1, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key int, label string",
    )
    salted = joins.lookup_join(facts, lookup, ["key"], how, rows_per_task=20)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_every_hot_key_is_split(spark):
    df = spark.range(60_000).select((col("id") % 12_000).alias("key"))
    assert skew.find_hot_keys(df, ["key"], rows_per_task=4).blocks.count() == 12_000


def test_lookup_join_handles_hot_keys_exceeding_broadcast_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    facts = make_skewed_df(spark, "fact", 400, [1, 2, 3], seed=1)
    lookup = create_inline_table(
        spark, [(key, str(key)) for key in range(5)], "key int, label string"
    )
    salted = joins.lookup_join(facts, lookup, ["key"], rows_per_task=20)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        facts.join(lookup, "key", "left")
    )


def test_null_safe_lookup_join_matches_null_keys(spark):
    facts = create_inline_table(
        spark, [(None, number) for number in range(50)], "key int, fact int"
    )
    lookup = create_inline_table(spark, [(None, "none")], "key int, label string")
    joined = joins.lookup_join(
        facts, lookup, ["key"], nulls_match=True, rows_per_task=10
    )
    assert collect_sorted_rows(joined) == [
        (None, number, "none") for number in range(50)
    ]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_many_to_many_join_matches_plain_join(spark, how):
    base = make_skewed_df(spark, "day", 60, [1, 4], seed=2)
    stops = make_skewed_df(spark, "stop", 80, [1, 2, None], seed=3)
    incidents = make_skewed_df(spark, "incident", 50, [1, 3], seed=4)
    joined = joins.join_many_to_many(
        base, [stops, incidents], ["key"], how, rows_per_block=2
    )
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        base.join(stops, "key", how).join(incidents, "key", how)
    )


def test_full_join_does_not_match_null_keys(spark):
    left = create_inline_table(spark, [(1, 10), (None, 11)], "key int, a int")
    middle = create_inline_table(spark, [(2, 20), (None, 21)], "key int, b int")
    right = create_inline_table(spark, [(2, 30)], "key int, c int")
    expected = [
        (None, None, 21, None),
        (None, 11, None, None),
        (1, 10, None, None),
        (2, None, 20, 30),
    ]
    assert (
        collect_sorted_rows(joins.join_full([left, middle, right], ["key"])) == expected
    )


def test_ratio_is_null_for_unmatched_keys(spark):
    numerator = create_inline_table(spark, [("a", 1), ("c", 1)], "key string, n int")
    denominator = create_inline_table(spark, [("a", 4), ("b", 2)], "key string, n int")
    assert collect_sorted_rows(
        joins.compute_ratio_by_key(numerator, denominator, ["key"], "n")
    ) == [("a", 0.25), ("b", None), ("c", None)]
