"""Gaussian kernel density estimates, returned as ``point, x, density``.

The bandwidth follows Scott's rule (sample standard deviation times n ** -0.2), and the grid extends past the data by
half its range on each side. The result is empty if there are fewer than two distinct values. Rows are first aggregated
into weighted values, and each kernel is evaluated only at the grid points within its cutoff radius.
"""

import math
import sys
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    rint,
    sequence,
    stddev_samp,
    when,
    xxhash64,
)

from gaugehouse.functions.expressions import ColumnOrName, column
from gaugehouse.session import get_cluster_parallelism
from gaugehouse.sources.tables import create_inline_table

GRID_POINTS = 1_000

# Exact densities below this threshold are reported as 0.
DENSITY_FLOOR = 1e-12

# Binning at this resolution changes a kernel's height by under 0.1% within five bandwidths of its centre.
BINS_PER_BANDWIDTH = 64

# Beyond this many bandwidths the kernel underflows a double.
_FULL_KERNEL_RADIUS = 39.0

_SCHEMA = "point int, x double, density double"


class _DistributionStats(NamedTuple):
    n: int
    low: float
    high: float
    bandwidth: float


def kernel_density(
    df: DataFrame, value: ColumnOrName, points: int = GRID_POINTS
) -> DataFrame:
    """Compute the exact density curve. Collects column statistics eagerly; cost grows with the column's cardinality."""
    value = column(value).cast("double")
    stats = _compute_distribution_stats(df, value)
    if stats is None:
        return create_inline_table(df.sparkSession, [], _SCHEMA)
    # Beyond this cutoff, all values combined add less than a rounding error to the smallest reported density.
    cutoff = math.sqrt(
        2 * max(-math.log(DENSITY_FLOOR * sys.float_info.epsilon * stats.bandwidth), 0)
    )
    density = when(col("density") >= DENSITY_FLOOR, col("density")).otherwise(0.0)
    return _evaluate_density(
        _bin_values(df, value, pool=value), stats, points, cutoff
    ).withColumn("density", density)


def binned_density(
    df: DataFrame, value: ColumnOrName, points: int = GRID_POINTS
) -> DataFrame:
    """Approximate a continuous column's density by replacing the values in each narrow bin with their mean."""
    value = column(value).cast("double")
    stats = _compute_distribution_stats(df, value)
    if stats is None:
        return create_inline_table(df.sparkSession, [], _SCHEMA)
    bin_index = floor((value - stats.low) * (BINS_PER_BANDWIDTH / stats.bandwidth))
    return _evaluate_density(
        _bin_values(df, value, pool=bin_index), stats, points, _FULL_KERNEL_RADIUS
    )


def _bin_values(df: DataFrame, value: Column, pool: Column) -> DataFrame:
    """Return each bin's mean and ``weight``, repartitioned because the result is small but expensive to process."""
    bins = df.filter(value.isNotNull()).groupBy(pool.alias("pool"))
    weighted_df = bins.agg(avg(value).alias("centre"), count("*").alias("weight"))
    return weighted_df.repartition(
        get_cluster_parallelism(df.sparkSession), xxhash64("pool")
    )


def _compute_distribution_stats(
    df: DataFrame, value: Column
) -> _DistributionStats | None:
    n, low, high, stddev = df.agg(
        count(value), F.min(value), F.max(value), stddev_samp(value)
    ).first()
    return None if low == high else _DistributionStats(n, low, high, stddev * n**-0.2)


def _evaluate_density(
    weighted_df: DataFrame, stats: _DistributionStats, points: int, cutoff: float
) -> DataFrame:
    spark = weighted_df.sparkSession
    span = stats.high - stats.low
    start = stats.low - span / 2
    step = 2 * span / (points - 1)
    x = start + col("point") * step

    nearest = rint((col("centre") - start) / step).cast("int")
    radius = math.ceil(cutoff * stats.bandwidth / step)
    kernel_points = sequence(
        greatest(nearest - radius, lit(0)), least(nearest + radius, lit(points - 1))
    )
    distance = (x - col("centre")) / stats.bandwidth
    height = col("weight") * exp(-0.5 * distance * distance)
    heights_df = weighted_df.withColumn("point", explode(kernel_points)).select(
        "point", height.alias("height")
    )
    grid_df = spark.range(points, numPartitions=1).select(
        col("id").cast("int"), lit(0.0)
    )
    normalizer = stats.n * stats.bandwidth * math.sqrt(2 * math.pi)
    density_df = (
        heights_df.union(grid_df)
        .groupBy("point")
        .agg((F.sum("height") / normalizer).alias("density"))
    )
    return density_df.select("point", x.alias("x"), "density")
