"""Small summary tables for charts. Spark computes them from the full dataset; plotting is left to the caller."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit

from gaugehouse.functions.expressions import (
    ColumnOrName,
    column,
    columns,
    alias_columns,
)
from gaugehouse.functions.metrics import total
from gaugehouse.operators.aggregates import sum_numeric, summarize
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.quantiles import FREQUENCY, VALUE, Distribution
from gaugehouse.operators.reshape import melt
from gaugehouse.operators.sampling import sample_n, sample_per_group
from gaugehouse.operators.skew import ROWS_PER_TASK
from gaugehouse.sources.tables import create_inline_table

_HISTOGRAM_SCHEMA = "bin int, lower_edge double, upper_edge double, row_count bigint"


def histogram_fixed(
    df: DataFrame,
    value: ColumnOrName,
    low: float,
    high: float,
    bins: int,
    weight: ColumnOrName | None = None,
) -> DataFrame:
    """Return ``bin, lower_edge, upper_edge, row_count`` for equal-width bins from ``low`` to ``high``.

    Bins are right-open, except that the last includes ``high``. Out-of-range values are dropped; empty bins report 0.
    """
    value = column(value).cast("double")
    span = float(high - low)
    row_weight = lit(1) if weight is None else column(weight)
    bin_index = least(floor((value - low) * bins / span), lit(bins - 1))
    binned = df.filter(value.between(low, high)).select(
        bin_index.alias("bin"), row_weight.alias("rows")
    )
    all_bins = df.sparkSession.range(
        bins, numPartitions=math.ceil(bins / ROWS_PER_TASK)
    ).select("id", lit(0))

    def compute_edge(index: Column) -> Column:
        return low + index * span / bins

    counts = summarize(binned.union(all_bins), ["bin"], {"row_count": F.sum("rows")})
    return counts.select(
        col("bin").cast("int"),
        compute_edge(col("bin")).alias("lower_edge"),
        compute_edge(col("bin") + 1).alias("upper_edge"),
        "row_count",
    )


def histogram(df: DataFrame, value: ColumnOrName, bins: int = 10) -> DataFrame:
    """Build an equal-width histogram, running one job to find the range. A constant column gets a range of width 1."""
    low, high = df.agg(
        F.min(column(value)).cast("double"), F.max(column(value)).cast("double")
    ).first()
    if low is None:
        return create_inline_table(df.sparkSession, [], _HISTOGRAM_SCHEMA)
    return histogram_fixed(df, value, *_pad_zero_width_range(low, high), bins)


def histogram_auto(df: DataFrame, value: ColumnOrName) -> DataFrame:
    """Build a histogram using the finer of the Sturges and Freedman-Diaconis rules. Materializes the value counts."""
    distribution = Distribution.of(df, value)
    n, low, q1, q3, high = (
        distribution.summary().select("n", "min_value", "q1", "q3", "max_value").first()
    )
    if n == 0:
        return create_inline_table(df.sparkSession, [], _HISTOGRAM_SCHEMA)
    sturges = math.log2(n) + 1 if low < high else 1
    freedman_diaconis = (high - low) * math.cbrt(n) / (2 * (q3 - q1)) if q1 < q3 else 1
    bins = math.ceil(max(sturges, freedman_diaconis))
    return histogram_fixed(
        distribution.counts, VALUE, *_pad_zero_width_range(low, high), bins, FREQUENCY
    )


def compute_bar_series(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName
) -> DataFrame:
    """Compute ``sum``, ``mean`` and ``max`` bar heights per group, such as category and hue, excluding null keys."""
    measures = {
        "sum": total(value),
        "mean": avg(column(value)),
        "max": F.max(column(value)),
    }
    return summarize(df, keys, measures, drop_null_keys=True)


def compute_stacked_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``measure`` and ``total`` for every numeric column per key, for a stacked bar chart."""
    totals = sum_numeric(df, keys)
    return melt(totals, keys, totals.columns[len(keys) :], "measure", "total")


def count_by_facet(df: DataFrame, facet: str, names: Sequence[str]) -> DataFrame:
    """Count each non-null value of the named columns per facet, returning ``variable, value, total``."""
    melted = melt(df, [facet], names)
    return summarize(
        melted, [facet, "variable", "value"], {"total": count("*")}, drop_null_keys=True
    )


def build_point_series(
    df: DataFrame,
    x: str,
    y: str,
    row_key: str,
    by: Sequence[str] = (),
    max_points: int | None = None,
    seed: int = 1,
) -> DataFrame:
    """Select ``row_key`` and non-null ``by``, ``x``, ``y``; ``max_points`` takes a deterministic sample per series."""
    points = filter_not_null(df, [*by, x, y]).select(
        *columns([row_key, *by]), *alias_columns({"x": x, "y": y})
    )
    if max_points is None:
        return points
    if by:
        return sample_per_group(points, by, max_points, row_key, seed)
    return sample_n(points, max_points, row_key, seed)


def _pad_zero_width_range(low: float, high: float) -> tuple[float, float]:
    return (low, high) if low < high else (low - 0.5, high + 0.5)
