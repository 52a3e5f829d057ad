"""Forecast accuracy joined with downtime and quality incidents by facility and day."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count

from gaugehouse.functions.dates import extract_date, minutes_between, week_and_year
from gaugehouse.functions.metrics import conditional_rate
from gaugehouse.operators.joins import join_many_to_many
from gaugehouse.plans.facilities.metrics import (
    CUTOFF,
    FACILITY_DAY,
    INTERVAL_KEY,
    get_approved_events,
    compute_daily_quality_units,
    work_intervals,
)
from gaugehouse.plans.forecasts.accuracy import (
    compute_daily_accuracy,
    has_positive_values,
)
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import Warehouse

INCIDENT_TABLES = ("fact_performance", "fact_quality_events", "fact_event_status")


def read_inputs(warehouse: Warehouse) -> list[DataFrame]:
    """Read the forecasts with positive values, followed by the ``INCIDENT_TABLES``."""
    return [
        warehouse.table("fact_forecast", where=has_positive_values()),
        *warehouse.tables(*INCIDENT_TABLES),
    ]


def get_downtime_intervals(performance: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Return one row per downtime interval, with its duration in whole minutes and its mean restated hours."""
    return work_intervals(performance, cutoff).select(
        *INTERVAL_KEY,
        extract_date("start_time").alias("event_date"),
        *week_and_year("start_time"),
        minutes_between("start_time", "end_time").alias("total_downtime_minutes"),
        "total_hours",
    )


def join_accuracy_with_incidents(
    forecasts: DataFrame,
    performance: DataFrame,
    events: DataFrame,
    statuses: DataFrame,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Left join daily forecast accuracy to downtime intervals and approved incidents on facility and date.

    A day with m downtime intervals and n incidents fans out to m * n rows, so summing the result double counts; use
    ``summarize_disruptions_by_alignment`` for aggregates. Skewed keys are split into blocks to spread their output
    across tasks.
    """
    daily_accuracy = compute_daily_accuracy(forecasts, cutoff).select(
        "forecast_date",
        "region",
        "facility_id",
        "forecast_b_pct_diff",
        "forecast_a_pct_diff",
        "forecast_b_alignment_status",
        "forecast_a_alignment_status",
    )
    downtime = get_downtime_intervals(performance, cutoff).select(
        "facility_id",
        col("event_date").alias("forecast_date"),
        "total_downtime_minutes",
        col("total_hours").alias("downtime_total_hours"),
    )
    incidents = get_approved_events(events, statuses, cutoff).select(
        "facility_id",
        extract_date("event_date").alias("forecast_date"),
        col("event_units").alias("affected_units"),
    )
    joined = join_many_to_many(
        daily_accuracy, [incidents, downtime], ["facility_id", "forecast_date"], "left"
    )
    return joined.select(
        *daily_accuracy.columns,
        "total_downtime_minutes",
        "downtime_total_hours",
        "affected_units",
    )


def summarize_disruptions_by_alignment(
    forecasts: DataFrame,
    performance: DataFrame,
    events: DataFrame,
    statuses: DataFrame,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute mean daily downtime hours and incident units by region and forecast A alignment status."""
    daily_accuracy = compute_daily_accuracy(forecasts, cutoff).withColumnRenamed(
        "forecast_date", "date"
    )
    daily_downtime = (
        work_intervals(performance, cutoff)
        .groupBy("facility_id", extract_date("start_time").alias("date"))
        .agg(F.sum("total_hours").alias("downtime_hours"))
    )
    return (
        daily_accuracy.join(daily_downtime, FACILITY_DAY, "left")
        .join(
            compute_daily_quality_units(events, statuses, cutoff), FACILITY_DAY, "left"
        )
        .fillna(0, ["downtime_hours", "total_event_units"])
        .groupBy("region", col("forecast_a_alignment_status").alias("status"))
        .agg(
            count("*").alias("facility_days"),
            avg("downtime_hours").alias("mean_downtime_hours"),
            avg("total_event_units").alias("mean_incident_units"),
            conditional_rate(col("total_event_units") > 0).alias("incident_day_pct"),
        )
    )


def publish_incidents(
    warehouse: Warehouse,
    output: str,
    file_format: FileFormat = "parquet",
    cutoff: date = CUTOFF,
) -> Report:
    """Publish daily forecast accuracy joined with downtime and incidents.

    The report contains the ``combined`` table.
    """
    combined = join_accuracy_with_incidents(*read_inputs(warehouse), cutoff)
    return publish_report({"combined": combined}, output, file_format)
