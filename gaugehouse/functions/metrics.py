"""Business metrics shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from gaugehouse.functions.expressions import ColumnOrName, column

ALIGNED = "Aligned"
NOT_ALIGNED = "Not Aligned"
TOLERANCE_PCT = 5

DAYS_PER_YEAR = 365


def total(value: ColumnOrName) -> Column:
    """Aggregate function: sum the non-null values, returning 0 rather than null if there are none."""
    return coalesce(F.sum(column(value)), lit(0))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute ``numerator / denominator * 100``; null if the denominator is zero."""
    return try_divide(column(numerator), column(denominator)) * 100


def conditional_rate(
    event: Column, given: Column | None = None, weight: ColumnOrName | None = None
) -> Column:
    """Aggregate function: compute the percentage of rows matching ``given`` that also match ``event``.

    Returns null if no row matches ``given``. For pre-aggregated input, ``weight`` is the count each row represents.
    """
    row_weight = lit(1) if weight is None else column(weight)
    if given is not None:
        row_weight = when(given, row_weight)
    return percentage(total(when(event, row_weight)), F.sum(row_weight))


def percent_variance(value: ColumnOrName, baseline: ColumnOrName) -> Column:
    """Compute the percent change from ``baseline`` to ``value``; null if the baseline is zero."""
    return percentage(column(value) - column(baseline), baseline)


def alignment_status(
    variance_pct: ColumnOrName, tolerance: float = TOLERANCE_PCT
) -> Column:
    """Return ``Aligned`` if the variance is non-null and within the tolerance (inclusive), else ``Not Aligned``."""
    return when(F.abs(column(variance_pct)) <= tolerance, ALIGNED).otherwise(
        NOT_ALIGNED
    )


def basis_points(hours: ColumnOrName, volume: ColumnOrName) -> Column:
    """Compute hours per 10,000 units. A null or non-positive volume gives 0; otherwise null hours give null."""
    volume = column(volume)
    return when(volume > 0, column(hours) / volume * 10_000).otherwise(0.0)


def minutes_to_hours(minutes: ColumnOrName) -> Column:
    """Convert minutes to fractional hours."""
    return column(minutes) / 60


def days_to_years(days: ColumnOrName) -> Column:
    """Convert days to fractional years, assuming a 365-day year."""
    return column(days) / DAYS_PER_YEAR


def body_mass_index(weight_kg: ColumnOrName, height_cm: ColumnOrName) -> Column:
    """Compute BMI in kilograms per square metre; null if the height is zero.

    The height is squared in centimetres so that floating-point error does not push a BMI of exactly 25 above 25.
    """
    height = column(height_cm).cast("double")
    return try_divide(column(weight_kg) * 10_000, height * height)


def binary_flag(condition: Column, when_missing: int = 0) -> Column:
    """Return 1 if the condition is true, 0 if false and ``when_missing`` if null."""
    return coalesce(condition.cast("bigint"), lit(when_missing))
