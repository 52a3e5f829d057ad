"""Sketch-based aggregations that keep shuffles small regardless of row count or cardinality."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    pmod,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from gaugehouse.functions.expressions import ColumnOrName, column, columns

# The rank error of an approximate quantile is less than n / QUANTILE_ACCURACY. For a KLL sketch of this size, that is
# about seven standard deviations of its random error.
QUANTILE_ACCURACY = 2_000
_KLL_SIZE = 16_384

# A group's map-side sketches are partially merged by this many tasks before a single task does the final merge.
_MERGE_WAYS = 256

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14

# Hash buckets per possible heavy hitter. With this many, infrequent keys fill a bucket to 2% of the threshold.
_BUCKETS_PER_HITTER = 50


def approx_quantiles(
    df: DataFrame, value: ColumnOrName, by: Sequence[str], permilles: Sequence[int]
) -> DataFrame:
    """Compute ``permille``, the exact ``n`` and the ``estimate`` for each group with non-null values, in one pass."""
    probabilities = [permille / 1000 for permille in permilles]
    sketch = kll_sketch_agg_double(column(value).cast("double"), _KLL_SIZE)
    quantiles = kll_sketch_get_quantile_double(
        kll_merge_agg_double("_sketch", _KLL_SIZE), lit(probabilities)
    )
    quantiles_df = (
        _group_for_partial_merge(df.filter(column(value).isNotNull()), by)
        .agg(F.count("*").alias("n"), sketch.alias("_sketch"))
        .groupBy(columns(by))
        .agg(F.sum("n").alias("n"), quantiles.alias("_found"))
    )
    estimates = explode(map_from_arrays(lit(list(permilles)), "_found")).alias(
        "permille", "estimate"
    )
    return quantiles_df.select(*columns(by), "n", estimates).select(
        *columns(by), "permille", "n", "estimate"
    )


def approx_distinct(
    df: DataFrame, by: str, key_sets: Mapping[str, Sequence[str]], overall: str = "all"
) -> DataFrame:
    """Compute the exact ``row_count`` and an approximate distinct count for each set of columns in ``key_sets``.

    Returns one row per value of the string column ``by``, plus a total row labelled ``overall``, which is merged from
    the per-group sketches without a second pass. Null counts as a value.
    """
    sketches = _group_for_partial_merge(df, [by]).agg(
        F.count("*").alias("row_count"),
        *(
            hll_sketch_agg(_null_safe_hash(keys), HLL_REGISTER_BITS).alias(name)
            for name, keys in key_sets.items()
        ),
    )
    grouped = sketches.withColumn(by, explode(array(column(by), lit(overall)))).groupBy(
        column(by)
    )
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(column(name))).alias(name)
            for name in key_sets
        ),
    )


def find_heavy_hitters(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows, with their ``row_count``.

    An eager first pass counts rows in a fixed number of hash buckets. A key's count never exceeds its bucket's, so the
    second pass only counts keys in the few buckets that reach the threshold, with no false negatives.
    """
    bucket = pmod(
        _null_safe_hash(keys), lit(math.ceil(_BUCKETS_PER_HITTER / min_share))
    )
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    threshold = math.floor(min_share * sum(bucket_counts.values()))
    candidates = df.filter(
        bucket.isin(
            [
                bucket_id
                for bucket_id, count in bucket_counts.items()
                if count >= threshold
            ]
        )
    )
    key_counts = candidates.groupBy(columns(keys)).agg(F.count("*").alias("row_count"))
    return key_counts.filter(
        try_divide("row_count", lit(sum(bucket_counts.values()))) >= min_share
    )


def _group_for_partial_merge(df: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group for the first of two merge stages, so no task receives a sketch from every map task of a large scan."""
    return df.withColumn("_way", spark_partition_id() % _MERGE_WAYS).groupBy(
        *columns(by), "_way"
    )


def _null_safe_hash(names: Sequence[str]) -> Column:
    """Hash multiple columns. ``xxhash64`` skips nulls, so a null indicator for each column is hashed as well."""
    return xxhash64(
        *(expr for value in columns(names) for expr in (value.isNull(), value))
    )
