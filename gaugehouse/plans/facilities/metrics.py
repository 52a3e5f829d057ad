"""Speed, cost and quality metrics per facility and day.

Fact tables are pre-aggregated by facility and day or week before joining, so facilities with many fact rows do not
skew the joins.

Cutoff handling follows each source owner's convention: volumes and values start just after midnight on the cutoff
date, quality events start at that midnight (inclusive), and hours and buffer events start the next day.
"""

from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, weekofyear, when

from gaugehouse.functions.dates import extract_date, iso_week_key, week_and_year
from gaugehouse.functions.expressions import lookup
from gaugehouse.functions.metrics import basis_points, minutes_to_hours
from gaugehouse.operators.filters import filter_after_day, filter_not_null, filter_since
from gaugehouse.operators.joins import join_full, lookup_join
from gaugehouse.operators.reshape import union_by_name
from gaugehouse.plans.volumes.counts import filter_units_processed
from gaugehouse.session import run_concurrently
from gaugehouse.sources.tables import Warehouse
from gaugehouse.workspace import materialize

CUTOFF = date(2024, 12, 31)
APPROVED = "approved"

# Maps the short country codes in value snapshots to country names. Any other code is already a country name.
COUNTRY_NAMES = {
    "C1": "Country1",
    "C2": "Country2",
    "C3": "Country3",
    "C4": "Country4",
    "C5": "Country5",
}

# Deduplication keys: rows with the same key are restatements of one interval or event.
INTERVAL_KEY = (
    "facility_id",
    "country",
    "facility_type",
    "process_name",
    "process_group",
    "start_time",
    "end_time",
)
BUFFER_EVENT_KEY = (
    "facility_id",
    "process_path",
    "event_start",
    "event_end",
    "event_family",
    "event_cause",
    "event_description",
)

FACILITY_DAY = ["facility_id", "date"]
HOURS_TO_BPS_COLUMNS = {
    f"metric_{letter}_hours": f"metric_{letter}_bps" for letter in "abcde"
}


class FacilityTables(NamedTuple):
    """Warehouse source tables for the scorecard."""

    dim_facility: DataFrame
    fact_volume: DataFrame
    fact_daily_value: DataFrame
    fact_performance: DataFrame
    fact_quality_events: DataFrame
    fact_event_status: DataFrame
    fact_buffer_events: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> Self:
        """Read all seven tables and validate their schemas."""
        return cls(*warehouse.tables(*cls._fields))


def work_intervals(performance: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Deduplicate intervals with a non-null facility type, averaging each hours column across restatements."""
    filtered = filter_after_day(
        filter_not_null(performance, ["facility_type"]), "start_time", cutoff
    )
    return filtered.groupBy(*INTERVAL_KEY).agg(
        *(avg(name).alias(name) for name in ["total_hours", *HOURS_TO_BPS_COLUMNS])
    )


def compute_hours_per_volume(
    facilities: DataFrame,
    volumes: DataFrame,
    daily_values: DataFrame,
    performance: DataFrame,
    cutoff: date = CUTOFF,
    match_year: bool = False,
) -> DataFrame:
    """Compute each hours metric per 10,000 units of the week's mean volume, by country snapshot and facility.

    Weeks are joined on ISO week number, so the same week shares one baseline across years; ``match_year`` adds the
    year to the join key. Hours apply only to the snapshot taken at 00:00 on their day, not to later snapshots.
    """
    daily_hours = (
        work_intervals(performance, cutoff)
        .groupBy("facility_id", extract_date("start_time").alias("date"))
        .agg(*(F.sum(name).alias(name) for name in HOURS_TO_BPS_COLUMNS))
    )
    is_midnight = col("snapshot_date") == col("date").cast("timestamp_ntz")
    rate_exprs = [
        basis_points(when(is_midnight, col(hours_col)), "avg_volume").alias(bps_col)
        for hours_col, bps_col in HOURS_TO_BPS_COLUMNS.items()
    ]
    return (
        _join_snapshots_to_volumes(
            facilities, volumes, daily_values, cutoff, match_year
        )
        .withColumn("date", extract_date("snapshot_date"))
        .join(daily_hours, FACILITY_DAY, "left")
        .select(
            "country_code",
            "snapshot_date",
            *FACILITY_DAY,
            "avg_value",
            "avg_volume",
            *rate_exprs,
        )
        .withColumn(
            "total_bps", sum(col(name) for name in HOURS_TO_BPS_COLUMNS.values())
        )
    )


def get_approved_event_ids(statuses: DataFrame) -> DataFrame:
    """Return the ``event_id`` of every event that has been approved at least once."""
    return statuses.filter(col("status") == APPROVED).select("event_id").distinct()


def get_approved_events(
    events: DataFrame, statuses: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Return approved quality events without exact duplicates. Corrections are kept alongside the original rows."""
    recent_events = filter_since(events, "event_date", cutoff)
    return lookup_join(
        recent_events, get_approved_event_ids(statuses), ["event_id"], "semi"
    ).distinct()


def compute_daily_quality_units(
    events: DataFrame, statuses: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Sum the units affected by approved quality events per facility and day."""
    return (
        get_approved_events(events, statuses, cutoff)
        .groupBy("facility_id", extract_date("event_date").alias("date"))
        .agg(F.sum("event_units").alias("total_event_units"))
        .select(*FACILITY_DAY, *week_and_year("date"), "total_event_units")
    )


def compute_daily_buffer_hours(
    buffer_events: DataFrame, facilities: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Sum the hours lost to buffer events at hub facilities per facility, day and region.

    If a facility has multiple distinct dimension rows in one region, its hours are counted once per row.
    """
    dim_counts = (
        filter_not_null(facilities, ["hub_id"])
        .distinct()
        .groupBy("facility_id", "region_code")
        .count()
    )
    daily_hours = (
        filter_after_day(buffer_events, "event_start", cutoff)
        .groupBy(*BUFFER_EVENT_KEY)
        .agg(avg(minutes_to_hours("minutes_affected")).alias("hours"))
        .groupBy("facility_id", extract_date("event_start").alias("date"))
        .agg(F.sum("hours").alias("hours"))
    )
    total_hours = (col("hours") * col("count")).alias("total_buffer_hours")
    return daily_hours.join(dim_counts, "facility_id").select(
        *FACILITY_DAY, "region_code", *week_and_year("date"), total_hours
    )


def compute_daily_metrics(tables: FacilityTables, cutoff: date = CUTOFF) -> DataFrame:
    """Full outer join speed, cost and quality metrics on facility and day, keeping days found in any source."""
    speed = compute_hours_per_volume(
        tables.dim_facility,
        tables.fact_volume,
        tables.fact_daily_value,
        tables.fact_performance,
        cutoff,
    )
    cost = compute_daily_buffer_hours(
        tables.fact_buffer_events, tables.dim_facility, cutoff
    )
    quality = compute_daily_quality_units(
        tables.fact_quality_events, tables.fact_event_status, cutoff
    )
    return join_full([cost, quality, speed], FACILITY_DAY).select(
        *FACILITY_DAY,
        *week_and_year("date"),
        coalesce("country_code", "region_code").alias("region"),
        *HOURS_TO_BPS_COLUMNS.values(),
        "total_bps",
        "total_buffer_hours",
        "total_event_units",
    )


def _join_snapshots_to_volumes(
    facilities: DataFrame,
    volumes: DataFrame,
    daily_values: DataFrame,
    cutoff: date,
    match_year: bool,
) -> DataFrame:
    """Left join the snapshots of eligible countries to weekly facility volumes on country and week."""
    week_key = iso_week_key if match_year else weekofyear
    eligible_facilities = filter_not_null(
        facilities, ["hub_id", "facility_type", "country"]
    ).select("facility_id", "country")
    weekly_volumes = (
        filter_since(
            filter_units_processed(volumes), "metric_date", cutoff, inclusive=False
        )
        .filter(col("volume_metric") != 0)
        .groupBy("facility_id", week_key("metric_date").alias("week"))
        .agg(avg("volume_metric").alias("avg_volume"))
        .join(eligible_facilities.distinct(), "facility_id")
    )
    snapshots = (
        filter_since(daily_values, "snapshot_date", cutoff, inclusive=False)
        .groupBy("country_code", "snapshot_date")
        .agg(avg("total_value").alias("avg_value"))
        .withColumn(
            "country",
            lookup("country_code", COUNTRY_NAMES, default=col("country_code")),
        )
        .withColumn("week", week_key("snapshot_date"))
        .join(eligible_facilities.select("country").distinct(), "country", "semi")
    )
    weekly_volumes, snapshots = run_concurrently(
        volumes.sparkSession,
        [partial(materialize, df) for df in (weekly_volumes, snapshots)],
    )
    # A left join would shuffle the facility rows onto a few hundred (country, week) keys. An inner join unioned with
    # the unmatched snapshots lets Spark broadcast the snapshots when they are small and avoid that shuffle.
    unmatched = snapshots.join(
        weekly_volumes.select("country", "week").distinct(), ["country", "week"], "anti"
    )
    return union_by_name(
        [weekly_volumes.join(snapshots, ["country", "week"]), unmatched]
    )
