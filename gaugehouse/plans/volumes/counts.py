"""Processed-unit counts: top reporting facilities, distribution by weekday and linear trends."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, datediff, lit

from gaugehouse.functions.dates import (
    WEEKDAY_NAMES,
    extract_date,
    calendar_name,
    weekday_number,
)
from gaugehouse.operators.aggregates import top_k_frequent
from gaugehouse.operators.filters import filter_not_null, filter_by_key
from gaugehouse.operators.outliers import compute_box_stats
from gaugehouse.operators.ranking import descending, sort_summary, top_k
from gaugehouse.operators.regression import fit_line, predict_at

# The metric type under which facilities report whole units processed.
UNITS_PROCESSED = "type.category.subcategory"

TREND_ORIGIN = date(2025, 1, 1)
TREND_HORIZON_DAYS = 28


def filter_units_processed(volumes: DataFrame) -> DataFrame:
    """Filter volume rows to the units-processed metric."""
    return filter_by_key(volumes, "metric_type", UNITS_PROCESSED)


def get_top_reporting_facilities(volumes: DataFrame, limit: int = 40) -> DataFrame:
    """Return ``position, facility_id, row_count`` for the facilities that report a count most often."""
    return top_k_frequent(
        filter_units_processed(volumes), "facility_id", limit
    ).withColumnRenamed("value", "facility_id")


def get_largest_counts(volumes: DataFrame, limit: int = 10) -> DataFrame:
    """Return the largest individual counts with their facility and date."""
    counts = filter_not_null(filter_units_processed(volumes), ["volume_metric"]).drop(
        "metric_type"
    )
    return top_k(
        counts,
        limit,
        [descending("volume_metric"), "facility_id", "metric_date"],
        position="position",
    )


def compute_weekday_box_stats(volumes: DataFrame) -> DataFrame:
    """Compute the mean and box-plot statistics of the counts per weekday, sorted with Monday first."""
    dated_volumes = filter_not_null(filter_units_processed(volumes), ["metric_date"])
    with_weekday = dated_volumes.withColumn(
        "weekday_number", weekday_number("metric_date")
    )
    box_stats = compute_box_stats(with_weekday, "volume_metric", ["weekday_number"])
    weekday = calendar_name("weekday_number", WEEKDAY_NAMES).alias("weekday")
    return sort_summary(
        box_stats.select("weekday_number", weekday, *box_stats.columns[1:]),
        ["weekday_number"],
    )


def fit_facility_trends(
    volumes: DataFrame,
    origin: date = TREND_ORIGIN,
    horizon_days: int = TREND_HORIZON_DAYS,
) -> DataFrame:
    """Regress each facility's volume on days since ``origin`` and project it ``horizon_days`` past its last reading."""
    readings = filter_not_null(filter_units_processed(volumes), ["facility_id"])
    trends = fit_line(
        readings,
        datediff(extract_date("metric_date"), lit(origin)),
        "volume_metric",
        ["facility_id"],
    )
    target_day = col("max_x").cast("int") + horizon_days
    return trends.select(
        "facility_id",
        "n",
        "slope",
        "intercept",
        date_add(lit(origin), target_day).alias("target_date"),
        predict_at(target_day).alias("projected_volume"),
    )
