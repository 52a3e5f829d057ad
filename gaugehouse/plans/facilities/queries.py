"""The facility reports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.correlation import correlation_matrix
from gaugehouse.operators.filters import filter_not_null, filter_by_key
from gaugehouse.operators.reshape import union_by_name
from gaugehouse.plans.facilities import (
    breakdowns,
    integrity,
    metrics,
    pairing,
    rollups,
    scorecard,
    sla,
)
from gaugehouse.sources.tables import Warehouse, read_table
from gaugehouse.workspace import new_scratch_path

_SPEED_TABLES = ("dim_facility", "fact_volume", "fact_daily_value", "fact_performance")
_LOG_TABLES = ("fact_performance", "fact_buffer_events")


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the scorecard of speed, SLA, quality and cost metrics per facility and day."""
    report = scorecard.publish_scorecard(
        Warehouse(spark, data_dir), new_scratch_path(spark, "scorecard")
    )
    return report.table("scorecard")


def scorecard_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return weekly and annual rollups of every scorecard metric at facility, region and network level."""
    report = rollups.publish_rollups(
        Warehouse(spark, data_dir), new_scratch_path(spark, "rollups")
    )
    return union_by_name(report.table(grain) for grain in rollups.GRAINS)


def facility_day_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return speed, cost and quality metrics per facility and day in wide format."""
    return metrics.compute_daily_metrics(
        metrics.FacilityTables.read(Warehouse(spark, data_dir))
    )


def performance_bps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked hours per 10,000 units of mean volume for the week number, by facility and country snapshot."""
    return metrics.compute_hours_per_volume(
        *Warehouse(spark, data_dir).tables(*_SPEED_TABLES)
    ).drop("date")


def performance_bps_same_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``performance_bps`` with volumes joined on both week and year, so later years never change the result."""
    return metrics.compute_hours_per_volume(
        *Warehouse(spark, data_dir).tables(*_SPEED_TABLES), match_year=True
    ).drop("date")


def approved_quality_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units affected by distinct approved quality events per facility and day."""
    return metrics.compute_daily_quality_units(
        *Warehouse(spark, data_dir).tables("fact_quality_events", "fact_event_status")
    )


def buffer_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours lost to distinct buffer events at hub facilities per facility, day and region."""
    return metrics.compute_daily_buffer_hours(
        *Warehouse(spark, data_dir).tables("fact_buffer_events", "dim_facility")
    )


def defects_per_million(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved defective units per million processed units, by facility and month."""
    tables = Warehouse(spark, data_dir).tables(
        "fact_quality_events", "fact_event_status", "fact_volume"
    )
    return breakdowns.compute_monthly_defect_rates(*tables)


def process_hours_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked hours per process, with a subtotal for each process group."""
    return breakdowns.aggregate_hours_by_process(
        read_table(spark, data_dir, "fact_performance")
    )


def sla_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SLA attainment of work intervals per facility, process and day."""
    return sla.compute_daily_attainment(read_table(spark, data_dir, "fact_performance"))


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the integrity audit and return its violation counts by table and rule."""
    report = integrity.publish_integrity_audit(
        Warehouse(spark, data_dir), new_scratch_path(spark, "integrity")
    )
    return report.table("summary")


def weekday_pairing_fit_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress booked loss on minutes affected over the weekday-paired logs, with a 95% confidence band."""
    return pairing.fit_paired_confidence_band(
        *Warehouse(spark, data_dir).tables(*_LOG_TABLES)
    )


def same_day_pairing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours and minutes affected per weekday, joining the two logs on facility and date."""
    return pairing.compute_paired_totals(
        *Warehouse(spark, data_dir).tables(*_LOG_TABLES), same_date=True
    )


def hours_correlations_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the correlation matrix of the six hours columns for each facility."""
    performance = filter_not_null(
        read_table(spark, data_dir, "fact_performance"), ["facility_id"]
    )
    return correlation_matrix(
        performance, ["total_hours", *metrics.HOURS_TO_BPS_COLUMNS], by=["facility_id"]
    )


def facility_lookup(
    spark: SparkSession, data_dir: str, facility_id: str = "FAC002"
) -> DataFrame:
    """Return all booked hours records for one facility."""
    performance = filter_by_key(
        read_table(spark, data_dir, "fact_performance"), "facility_id", facility_id
    )
    return performance.select(
        "facility_id", "process_name", "start_time", "end_time", "total_hours"
    )
