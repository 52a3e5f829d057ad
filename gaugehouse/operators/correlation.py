"""Pearson correlations between columns."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    covar_pop,
    explode,
    first,
    floor,
    get,
    lit,
    signum,
    spark_partition_id,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

from gaugehouse.functions.expressions import column, columns

# Each matrix cell's per-batch moments are merged in this many buckets before a final merge in one task.
_MERGE_BUCKETS = 256

_MOMENTS = ("mean_x", "mean_y", "xx", "yy", "xy", "low_x", "high_x", "low_y", "high_y")


def correlation_matrix(
    df: DataFrame, names: Sequence[str], by: Sequence[str] = (), full: bool = False
) -> DataFrame:
    """Compute ``row_measure, column_measure, n, correlation`` per group in a single pass.

    Each coefficient uses the ``n`` rows where both columns are non-null, and is null if either is constant over those
    rows. Returns the lower triangle in the order of ``names``, as in a heat map, or the whole matrix if ``full``.
    """
    size = len(names)
    cells = [
        row * size + col
        for row in range(size)
        for col in range(size)
        if full or col < row
    ]
    stats_df = (
        _compute_grouped_stats(df, names, by, cells)
        if by
        else _compute_global_stats(df, names, cells)
    )
    labels = lit(list(names))
    correlation = F.col("correlation")
    return stats_df.select(
        *columns(by),
        get(labels, floor(F.col("_cell") / size).cast("int")).alias("row_measure"),
        get(labels, F.col("_cell") % size).alias("column_measure"),
        "n",
        when(F.abs(correlation) > 1, signum(correlation))
        .otherwise(correlation)
        .alias("correlation"),
    )


def _compute_grouped_stats(
    df: DataFrame, names: Sequence[str], by: Sequence[str], cells: list[int]
) -> DataFrame:
    """Aggregate each row once per cell in the JVM, since batches have too few rows per group for matrix products."""
    measures_df = df.select(
        *columns(by),
        F.array(*(column(name).cast("double") for name in names)).alias("_measures"),
    )
    x = get("_measures", floor(F.col("_cell") / len(names)).cast("int"))
    y = get("_measures", F.col("_cell") % len(names))
    pairs_df = measures_df.withColumn("_cell", explode(lit(cells))).select(
        *columns(by),
        "_cell",
        when(y.isNotNull(), x).alias("_x"),
        when(x.isNotNull(), y).alias("_y"),
    )

    # Floating-point error can give a constant column a tiny variance, so compare its min and max instead.
    both_vary = (F.min("_x") < F.max("_x")) & (F.min("_y") < F.max("_y"))
    coefficient = try_divide(covar_pop("_x", "_y"), stddev_pop("_x") * stddev_pop("_y"))
    return pairs_df.groupBy(*columns(by), "_cell").agg(
        count("_x").alias("n"), when(both_vary, coefficient).alias("correlation")
    )


def _compute_global_stats(
    df: DataFrame, names: Sequence[str], cells: list[int]
) -> DataFrame:
    """Compute ungrouped correlations from each Arrow batch's central moments, using masked matrix products."""
    row_idx, col_idx = np.divmod(np.array(cells, int), len(names))
    fields = ["_cell", "n", *_MOMENTS]

    def compute_moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array(
                [array.to_numpy(zero_copy_only=False) for array in batch.columns]
            )
            is_valid = ~np.isnan(values)
            mask = is_valid.astype(float)
            col_means = np.where(is_valid, values, 0).sum(axis=1) / np.maximum(
                mask.sum(axis=1), 1
            )
            centred = np.where(is_valid, values - col_means[:, None], 0)

            # Entry (i, j) of each matrix describes column i over the rows where column j is also non-null.
            n = mask @ mask.T
            sums = centred @ mask.T
            raw_squares = centred**2 @ mask.T
            shift = sums / np.maximum(n, 1)
            means = col_means[:, None] + shift
            squares = raw_squares - sums * shift
            products = centred @ centred.T - sums * shift.T
            low = np.full(n.shape, -np.inf)
            high = np.full(n.shape, np.inf)
            for i, j in np.argwhere(squares <= 1e-9 * raw_squares):
                paired = values[i, is_valid[i] & is_valid[j]]
                low[i, j], high[i, j] = paired.min(initial=np.inf), paired.max(
                    initial=-np.inf
                )
            stats = [
                n.astype(int),
                means,
                means.T,
                squares,
                squares.T,
                products,
                low,
                high,
                low.T,
                high.T,
            ]
            yield pa.record_batch(
                [
                    pa.array(cells, pa.int32()),
                    *(stat[row_idx, col_idx] for stat in stats),
                ],
                fields,
            )

    schema = ", ".join(
        ["_cell int", "n long", *(f"{name} double" for name in _MOMENTS)]
    )
    moments_df = df.select(*(column(name).cast("double") for name in names)).mapInArrow(
        compute_moments, schema
    )
    all_cells_df = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(cells)).alias("_cell")
    )
    moments_df = moments_df.unionByName(
        all_cells_df.withColumn("n", lit(0)), allowMissingColumns=True
    )
    merged_df = _merge_moments(
        _merge_moments(
            moments_df.withColumn("_way", spark_partition_id() % _MERGE_BUCKETS), "_way"
        )
    )
    both_vary = (F.col("low_x") < F.col("high_x")) & (F.col("low_y") < F.col("high_y"))
    coefficient = try_divide("xy", sqrt("xx") * sqrt("yy"))
    return merged_df.select(
        "_cell", "n", when(both_vary, coefficient).alias("correlation")
    )


def _merge_moments(moments_df: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial central moments per cell, correcting for the differences between their means."""
    keys, n = ["_cell", *extra_keys], F.col("n")
    window = Window.partitionBy(keys)
    row_count = F.sum(n).over(window)
    means = {
        axis: try_divide(F.sum(n * F.col(f"mean_{axis}")).over(window), row_count)
        for axis in "xy"
    }
    deltas = {axis: F.col(f"mean_{axis}") - F.col(axis) for axis in "xy"}
    return (
        moments_df.withColumns(means)
        .groupBy(keys)
        .agg(
            F.sum(n).alias("n"),
            *(first(axis).alias(f"mean_{axis}") for axis in "xy"),
            *(
                F.sum(F.col(a + b) + n * deltas[a] * deltas[b]).alias(a + b)
                for a, b in ("xx", "yy", "xy")
            ),
            *(F.min(f"low_{axis}").alias(f"low_{axis}") for axis in "xy"),
            *(F.max(f"high_{axis}").alias(f"high_{axis}") for axis in "xy"),
        )
    )
