"""Facility downtime episodes merged from overlapping intervals, and the incidents that occurred during downtime."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct

from gaugehouse.functions.dates import to_epoch_micros
from gaugehouse.operators.filters import filter_after_day
from gaugehouse.operators.intervals import find_covering_intervals, merge_intervals
from gaugehouse.operators.joins import lookup_join
from gaugehouse.plans.facilities.metrics import (
    CUTOFF,
    get_approved_events,
    work_intervals,
)
from gaugehouse.plans.forecasts.incidents import INCIDENT_TABLES
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource, Warehouse
from gaugehouse.workspace import materialize


def episodes(performance: DataFrame, cutoff: date = CUTOFF) -> DataFrame:
    """Merge each facility's downtime intervals across all processes into continuous episodes."""
    return merge_intervals(
        work_intervals(performance, cutoff), ["facility_id"], "start_time", "end_time"
    )


def match_incidents_to_downtime(
    performance: DataFrame,
    events: DataFrame,
    statuses: DataFrame,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Return one row per approved incident, with the number of downtimes active at its facility at the event time.

    ``process_name`` and ``downtime_start`` come from the active downtime that started last, with ties broken by
    ascending process name.
    """
    join_keys = ["facility_id", "event_date"]
    incidents = materialize(
        get_approved_events(events, statuses, cutoff).select(
            "event_id", *join_keys, "event_units"
        )
    )
    latest_first = struct(
        -to_epoch_micros("start_time"),
        isnull("process_name"),
        "process_name",
        "start_time",
    )
    # Apply the cutoff here too, so that older history is skipped when measuring the data size per facility.
    recent_performance = filter_after_day(performance, "start_time", cutoff)
    deduplicate_intervals = partial(work_intervals, cutoff=cutoff)
    active_downtimes = find_covering_intervals(
        incidents,
        recent_performance,
        ["facility_id"],
        "event_date",
        "start_time",
        "end_time",
        latest_first,
        deduplicate=deduplicate_intervals,
    )
    return lookup_join(incidents, active_downtimes, join_keys).select(
        *incidents.columns,
        coalesce("covering", lit(0)).alias("running_downtimes"),
        "preferred.process_name",
        col("preferred.start_time").alias("downtime_start"),
    )


def publish_episodes(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    cutoff: date = CUTOFF,
) -> Report:
    """Publish each facility's continuous downtime episodes, counting downtime that overlaps across processes once.

    The report contains the ``episodes`` table.
    """
    return publish_report(
        {"episodes": episodes(source.table("fact_performance"), cutoff)},
        output,
        file_format,
    )


def publish_downtime_incidents(
    warehouse: Warehouse,
    output: str,
    file_format: FileFormat = "parquet",
    cutoff: date = CUTOFF,
) -> Report:
    """Publish each approved quality incident with the downtime active at its facility at the event time.

    The report contains the ``incidents`` table.
    """
    incidents = match_incidents_to_downtime(*warehouse.tables(*INCIDENT_TABLES), cutoff)
    return publish_report({"incidents": incidents}, output, file_format)
