"""Daily forecast accuracy per facility for measures a and b."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gaugehouse.functions.dates import extract_date
from gaugehouse.functions.expressions import all_of
from gaugehouse.functions.metrics import (
    TOLERANCE_PCT,
    alignment_status,
    percent_variance,
)
from gaugehouse.functions.numbers import round_half_away
from gaugehouse.operators.filters import filter_since
from gaugehouse.plans.facilities.metrics import CUTOFF
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource

FORECAST_DAY = ("region", "facility_id", "forecast_date")
VALUE_COLUMNS = (
    "forecast_value_a",
    "forecast_value_b",
    "actual_value_a",
    "actual_value_b",
)


def has_positive_values() -> Column:
    """Return a predicate for rows whose forecast and actual values are all positive and can therefore be compared."""
    return all_of(col(name) > 0 for name in VALUE_COLUMNS)


def compute_daily_totals(forecasts: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Sum and count rows per facility and day, using rows with four positive values after 23:59:59 on the cutoff date.

    Every saved forecast version is included. Totals from different batches can be merged with ``add_totals``.
    """
    recent_forecasts = filter_since(
        forecasts,
        "forecast_timestamp",
        datetime.combine(cutoff, time(23, 59, 59)),
        inclusive=False,
    )
    valid_forecasts = recent_forecasts.filter(has_positive_values())
    return add_totals(
        valid_forecasts.withColumns(
            {"forecast_date": extract_date("forecast_timestamp"), "row_count": lit(1)}
        )
    )


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``compute_daily_totals`` by region, facility and day."""
    sums = [F.sum(name).alias(name) for name in (*VALUE_COLUMNS, "row_count")]
    return totals.groupBy(*FORECAST_DAY).agg(
        *sums, F.max("last_update_date").alias("last_update_date")
    )


def score_totals(totals: DataFrame, tolerance: float = TOLERANCE_PCT) -> DataFrame:
    """Compute means, percentage differences and alignment statuses from the output of ``compute_daily_totals``.

    The alignment status uses the unrounded difference.
    """
    variances = {
        measure: percent_variance(
            f"actual_value_{measure}", f"forecast_value_{measure}"
        )
        for measure in "ab"
    }
    return totals.withColumns(
        {name: col(name) / col("row_count") for name in VALUE_COLUMNS}
    ).select(
        *FORECAST_DAY,
        *VALUE_COLUMNS,
        *(
            round_half_away(pct, 2).alias(f"forecast_{measure}_pct_diff")
            for measure, pct in variances.items()
        ),
        *(
            alignment_status(pct, tolerance).alias(
                f"forecast_{measure}_alignment_status"
            )
            for measure, pct in variances.items()
        ),
        "last_update_date",
    )


def compute_daily_accuracy(
    forecasts: DataFrame, cutoff: date = CUTOFF, tolerance: float = TOLERANCE_PCT
) -> DataFrame:
    """Compute mean forecasts and actuals, percentage differences and alignment status per region, facility and day."""
    return score_totals(compute_daily_totals(forecasts, cutoff), tolerance)


def publish_accuracy(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    cutoff: date = CUTOFF,
) -> Report:
    """Publish daily forecast accuracy per facility, with an alignment status based on a 5% tolerance.

    The report contains the ``accuracy`` table.
    """
    forecasts = source.table("fact_forecast", where=has_positive_values())
    return publish_report(
        {"accuracy": compute_daily_accuracy(forecasts, cutoff)}, output, file_format
    )
