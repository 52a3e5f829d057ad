"""Box plot statistics and outlier removal based on exact quantiles."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from gaugehouse.functions.expressions import ColumnOrName, all_of, column, columns
from gaugehouse.functions.metrics import total
from gaugehouse.operators.quantiles import FREQUENCY, VALUE, Distribution
from gaugehouse.operators.reshape import melt, union_by_name
from gaugehouse.operators.skew import ROWS_PER_TASK, broadcast_if_small
from gaugehouse.workspace import materialize

# A value is an outlier if it lies more than this many interquartile ranges outside the quartiles.
WHISKER_IQR_MULTIPLIER = 1.5


def compute_box_stats(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str] = (),
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Compute ``n, mean, q1, median, q3, whisker_low, whisker_high, outliers`` for each group with non-null values.

    The whiskers are the most extreme non-outlier values. Scans ``df`` once and materializes its value counts.
    """
    distribution = Distribution.of(
        df.filter(column(value).isNotNull()), value, by, rows_per_task=rows_per_task
    )
    summary_cols = columns([*by, "n", "mean", "q1", "median", "q3"])
    inlier_value = when(_within_whiskers(), col(VALUE))
    return (
        distribution.beside(distribution.summary().select(summary_cols))
        .groupBy(summary_cols)
        .agg(
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            total(when(inlier_value.isNull(), col(FREQUENCY))).alias("outliers"),
        )
    )


def with_box_band(
    df: DataFrame,
    value: ColumnOrName,
    box_stats: DataFrame,
    by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add each value's box plot band: 0 or 5 for a low or high outlier, otherwise its quartile from 1 to 4.

    ``box_stats`` is the output of ``compute_box_stats``. A value on a quartile boundary falls in the lower band.
    The band is null if the value is null or its group has no statistics.
    """
    value, box = column(value), col("_box")
    stats_df = broadcast_if_small(
        box_stats.select(*columns(by), struct("*").alias("_box"))
    )
    quartile = 1 + sum(
        (box[boundary] < value).cast("int") for boundary in ("q1", "median", "q3")
    )
    band = (
        when(value < box["whisker_low"], 0)
        .when(value > box["whisker_high"], 5)
        .otherwise(quartile)
    )
    return df.join(stats_df, list(by), "left").select(
        *columns(df.columns), band.alias(name)
    )


def trim_quantiles(
    df: DataFrame, names: Sequence[str], low: float = 0.025, high: float = 0.975
) -> DataFrame:
    """Keep rows where every column in ``names`` is non-null and within its own quantile bounds, inclusive.

    All bounds are computed eagerly, in a single pass over the untrimmed table.
    """
    long_df = melt(df, [], names, "name", "value")
    summary = Distribution.of(long_df, "value", ["name"]).summary(
        {"low": low, "high": high}
    )
    bounds = summary.select("name", "low", "high").take(len(names))
    return df.filter(
        all_of(
            column(bound["name"]).between(bound["low"], bound["high"])
            for bound in bounds
        )
    )


def trim_outliers_iteratively(
    df: DataFrame,
    value: ColumnOrName,
    by: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Iteratively remove outliers from each group until none remain.

    Returns ``rounds`` (iterations that removed values), ``kept, removed, kept_min, kept_max, kept_mean`` per group.
    The input is scanned once to build value counts. While any group has too many distinct values for one task, each
    iteration runs as a set of Spark jobs; otherwise each group runs all its remaining iterations in a single task.
    """
    original = Distribution.of(
        df.filter(column(value).isNotNull()), value, by, rows_per_task=rows_per_task
    )
    remaining = original
    completed_rounds = 0
    bounds_dfs = []
    while not remaining.compact:
        flagged_df = remaining.beside(remaining.summary()).withColumn(
            "_kept", when(_within_whiskers(), col(VALUE))
        )
        bounds_df = materialize(
            flagged_df.groupBy(columns(by)).agg(
                F.min("_kept").alias("kept_min"),
                F.max("_kept").alias("kept_max"),
                (count("_kept") == count("*")).alias("_stable"),
            )
        )
        bounds_dfs.append(
            bounds_df.filter("_stable")
            .drop("_stable")
            .withColumn("rounds", lit(completed_rounds))
        )
        inliers_df = remaining.beside(bounds_df.filter(~col("_stable"))).filter(
            _within_trim_bounds()
        )
        remaining = Distribution.of(inliers_df, VALUE, by, FREQUENCY, rows_per_task)
        completed_rounds += 1
    bounds_dfs.append(_compute_trim_bounds_in_task(remaining, completed_rounds))

    kept_count = when(_within_trim_bounds(), col(FREQUENCY))
    return (
        original.beside(union_by_name(bounds_dfs))
        .groupBy(*columns(by), "rounds", "kept_min", "kept_max")
        .agg(
            total(kept_count).alias("kept"),
            (total(FREQUENCY) - total(kept_count)).alias("removed"),
            (F.sum(kept_count * col(VALUE)) / F.sum(kept_count)).alias("kept_mean"),
        )
        .select(
            *columns(by),
            "rounds",
            "kept",
            "removed",
            "kept_min",
            "kept_max",
            "kept_mean"
        )
    )


def _within_whiskers() -> Column:
    margin = (col("q3") - col("q1")) * WHISKER_IQR_MULTIPLIER
    return col(VALUE).between(col("q1") - margin, col("q3") + margin)


def _within_trim_bounds() -> Column:
    return col(VALUE).between(col("kept_min"), col("kept_max"))


def _compute_trim_bounds_in_task(
    distribution: Distribution, completed_rounds: int
) -> DataFrame:
    """Compute ``rounds, kept_min, kept_max`` per group. Each group's value counts must fit in a single task."""
    by = list(distribution.by)

    def compute_group_bounds(counts: pa.Table) -> pa.Table:
        sorted_counts = counts.sort_by(VALUE)
        values = sorted_counts[VALUE].to_numpy()
        frequencies = sorted_counts[FREQUENCY].to_numpy()
        rounds = completed_rounds
        while True:
            ranks = frequencies.cumsum()
            positions = np.array([0.25, 0.75]) * (ranks[-1] - 1)
            lower, upper = values[
                ranks.searchsorted(
                    [np.floor(positions), np.ceil(positions)], side="right"
                )
            ]
            q1, q3 = lower + (upper - lower) * (positions % 1)
            margin = (q3 - q1) * WHISKER_IQR_MULTIPLIER
            is_outlier = (values < q1 - margin) | (values > q3 + margin)
            if not is_outlier.any():
                group_key = {name: counts[name][:1] for name in by}
                bounds = {
                    "rounds": [np.int32(rounds)],
                    "kept_min": values[:1],
                    "kept_max": values[-1:],
                }
                return pa.table(group_key | bounds)
            values = values[~is_outlier]
            frequencies = frequencies[~is_outlier]
            rounds = rounds + 1

    schema = distribution.counts.select(columns(by)).schema
    schema = (
        schema.add("rounds", "integer")
        .add("kept_min", "double")
        .add("kept_max", "double")
    )
    return distribution.counts.groupBy(columns(by)).applyInArrow(
        compute_group_bounds, schema
    )
