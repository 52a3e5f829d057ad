"""Least-squares linear regression, predictions and confidence bands."""

import math
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    explode,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from gaugehouse.functions.expressions import ColumnOrName, column, columns
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.sources.tables import create_inline_table
from gaugehouse.workspace import materialize

BAND_POINTS = 80
CONFIDENCE = 0.95


def compute_line_moments(
    df: DataFrame, x: ColumnOrName, y: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n, min_x, max_x, mean_x, mean_y`` and the centred sums ``sxx, sxy, syy`` per group for a linear fit.

    Rows with a null x or y are excluded.
    """
    points_df = df.select(
        *columns(by),
        column(x).cast("double").alias("_x"),
        column(y).cast("double").alias("_y"),
    )
    n = count("*")
    return (
        filter_not_null(points_df, ["_x", "_y"])
        .groupBy(columns(by))
        .agg(
            n.alias("n"),
            F.min("_x").alias("min_x"),
            F.max("_x").alias("max_x"),
            avg("_x").alias("mean_x"),
            avg("_y").alias("mean_y"),
            (var_pop("_x") * n).alias("sxx"),
            (covar_pop("_x", "_y") * n).alias("sxy"),
            (var_pop("_y") * n).alias("syy"),
        )
    )


def fit_line(
    df: DataFrame, x: ColumnOrName, y: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Regress y on x and return ``n, slope, intercept, min_x, max_x`` per group.

    The slope and intercept are null for groups with fewer than two distinct x values.
    """
    slope = when(col("min_x") < col("max_x"), try_divide("sxy", "sxx"))
    intercept = col("mean_y") - slope * col("mean_x")
    moments = compute_line_moments(df, x, y, by)
    return moments.select(
        *columns(by),
        "n",
        slope.alias("slope"),
        intercept.alias("intercept"),
        "min_x",
        "max_x",
    )


def predict_at(x: ColumnOrName) -> Column:
    """Return the predicted value at ``x`` for a row of ``fit_line`` output."""
    return col("slope") * column(x) + col("intercept")


def project_line(
    fits: DataFrame, start: Column | int, end: Column | int, x_name: str = "x"
) -> DataFrame:
    """Expand each fit to one row per integer x from ``start`` to ``end`` inclusive, with its ``predicted`` value."""
    expanded_df = fits.withColumn(x_name, explode(sequence(lit(start), lit(end))))
    return expanded_df.withColumn("predicted", predict_at(x_name))


def fit_confidence_band(
    moments: DataFrame,
    weight: ColumnOrName | None = None,
    points: int = BAND_POINTS,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Fit one line across all groups of ``compute_line_moments`` and return ``point, x, fitted, band_low, band_high``.

    ``weight`` is the frequency weight of each point in a group. The band is the confidence interval of the fitted
    mean, evaluated at evenly spaced x over the data's range. The result is empty if there are fewer than three points
    or x is constant. Materializes ``moments`` and pools them in two passes to keep the centred sums numerically stable.
    """
    weight_col = lit(1.0) if weight is None else column(weight).cast("double")
    weighted_df = materialize(
        moments.withColumn("_repeats", weight_col).filter(
            col("_repeats") * col("n") > 0
        )
    )
    weighted_n = col("_repeats") * col("n")
    n, min_x, max_x, mean_x, mean_y = weighted_df.agg(
        F.sum(weighted_n),
        F.min("min_x"),
        F.max("max_x"),
        F.sum(weighted_n * col("mean_x")) / F.sum(weighted_n),
        F.sum(weighted_n * col("mean_y")) / F.sum(weighted_n),
    ).first()
    spark = moments.sparkSession
    if n is None or n < 3 or min_x == max_x:
        return create_inline_table(
            spark,
            [],
            "point int, x double, fitted double, band_low double, band_high double",
        )

    dx = col("mean_x") - mean_x
    dy = col("mean_y") - mean_y
    sxx, sxy, syy = weighted_df.agg(
        F.sum(col("_repeats") * col("sxx") + weighted_n * dx * dx),
        F.sum(col("_repeats") * col("sxy") + weighted_n * dx * dy),
        F.sum(col("_repeats") * col("syy") + weighted_n * dy * dy),
    ).first()
    residual_std_error = math.sqrt(max(syy - sxy * sxy / sxx, 0.0) / (n - 2))
    scale = student_t_critical_value(confidence, n - 2) * residual_std_error

    x = min_x + col("id") * (max_x - min_x) / (points - 1)
    fitted = mean_y + (x - mean_x) * (sxy / sxx)
    margin = scale * sqrt(1 / n + (x - mean_x) ** 2 / sxx)
    return spark.range(points, numPartitions=1).select(
        col("id").cast("int").alias("point"),
        x.alias("x"),
        fitted.alias("fitted"),
        (fitted - margin).alias("band_low"),
        (fitted + margin).alias("band_high"),
    )


def student_t_critical_value(confidence: float, dof: float) -> float:
    """Return the two-sided Student's t critical value for ``confidence`` and ``dof`` degrees of freedom.

    Uses Newton's method starting from the normal critical value, integrating the density by Gauss-Legendre quadrature.
    For large ``dof``, uses the leading terms of the expansion in Abramowitz and Stegun 26.7.5, which are more accurate.
    """
    t = NormalDist().inv_cdf(0.5 + confidence / 2)
    if dof > 10_000:
        return (
            t + (t**3 + t) / (4 * dof) + (5 * t**5 + 16 * t**3 + 3 * t) / (96 * dof**2)
        )

    norm_constant = math.exp(
        math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)
    ) / math.sqrt(dof * math.pi)

    def density(x: np.ndarray | float) -> np.ndarray:
        return norm_constant * np.exp(-(dof + 1) / 2 * np.log1p(x * x / dof))

    nodes, weights = np.polynomial.legendre.leggauss(128)
    for _ in range(50):
        probability = t * weights @ density(t * (nodes + 1) / 2)
        t += (confidence - probability) / (2 * density(t))
    return float(t)
