"""Facility scorecard: a row-numbered, long-format table of metrics per facility and day, for use in pivot tables."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    inline,
    lit,
    struct,
)

from gaugehouse.functions.dates import week_and_year
from gaugehouse.operators.ordered import SLICE, number_sliced_rows, ordered_slices
from gaugehouse.operators.ranking import sort_keys
from gaugehouse.plans.facilities.metrics import (
    CUTOFF,
    FacilityTables,
    compute_daily_metrics,
)
from gaugehouse.plans.facilities.sla import SLA_TARGETS, SlaTarget
from gaugehouse.session import get_cluster_parallelism
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import Warehouse, create_inline_table


class Metric(NamedTuple):
    """Scorecard metric definition. ``measure`` is its daily metrics column, or ``None`` to report the SLA targets."""

    subcategory: str
    name: str
    unit: str
    measure: str | None


CATEGORY = "Output"

# Scorecard metrics in rank order.
METRICS = (
    Metric("Speed", "Performance Metric A", "bps", "metric_a_bps"),
    Metric("Speed", "Performance Metric B", "bps", "metric_b_bps"),
    Metric("Speed", "Performance Metric C", "bps", "metric_c_bps"),
    Metric("Speed", "Performance Metric D", "bps", "metric_d_bps"),
    Metric("Speed", "Performance Metric E", "bps", "metric_e_bps"),
    Metric("Speed", "SLA", "mins", None),
    Metric("Quality", "Quality Events", "DPMO", "total_event_units"),
    Metric("Cost", "Resource Hours Type 1", "hours", "total_buffer_hours"),
    Metric("Cost", "Resource Hours Type 2", "hours", "total_buffer_hours"),
    Metric("Cost", "Resource Hours Type 3", "hours", "total_buffer_hours"),
    Metric("Cost", "Buffer Management", "%", "total_buffer_hours"),
    Metric("Cost", "Resource Hours Type 4", "hours", "total_buffer_hours"),
    Metric("Cost", "Resource Hours Type 5", "hours", "total_buffer_hours"),
)

_LINE_SCHEMA = "struct<rank: int, process_type: string, metric_value: double>"


def scorecard(
    daily_metrics: DataFrame,
    sla_targets: Sequence[SlaTarget] = SLA_TARGETS,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Unpivot ``compute_daily_metrics`` to one row per non-null metric, ordered by date, facility, rank and process.

    ``row_num`` is assigned by metric, then by date and facility. Both orderings come from a single range shuffle of
    the daily rows before they are exploded; all later steps are partition-local.
    """
    partitioned = ordered_slices(
        daily_metrics,
        ["date", "facility_id"],
        get_cluster_parallelism(daily_metrics.sparkSession),
    )
    lines = build_metric_lines(partitioned, sla_targets, metrics, carry=[SLICE])
    numbered = number_sliced_rows(
        lines,
        ["date", "facility_id", "process_type", "region", "metric_value"],
        sections=["rank"],
    )
    return numbered.sortWithinPartitions(
        sort_keys(["date", "facility_id", "row_num"])
    ).select(
        "row_num",
        lit(CATEGORY).alias("category"),
        *metric_labels(metrics),
        "date",
        *week_and_year("date"),
        "region",
        "facility_id",
        "process_type",
        "metric_value",
    )


def publish_scorecard(
    warehouse: Warehouse,
    output: str,
    file_format: FileFormat = "parquet",
    cutoff: date = CUTOFF,
    sla_targets: Sequence[SlaTarget] = SLA_TARGETS,
) -> Report:
    """Publish speed, SLA, quality and cost metrics per facility and day, from the seven warehouse tables.

    The report contains the ``scorecard`` table and replaces the previous report.
    """
    daily_metrics = compute_daily_metrics(FacilityTables.read(warehouse), cutoff)
    return publish_report(
        {"scorecard": scorecard(daily_metrics, sla_targets)}, output, file_format
    )


def metric_labels(metrics: Sequence[Metric]) -> list[Column]:
    """Derive ``subcategory, metric, unit`` from the ``rank`` and ``process_type`` columns of ``build_metric_lines``."""

    def lookup_label(field: str) -> Column:
        return get(lit([getattr(metric, field) for metric in metrics]), "rank")

    metric_name = concat_ws(" - ", lookup_label("name"), "process_type")
    return [
        lookup_label("subcategory").alias("subcategory"),
        metric_name.alias("metric"),
        lookup_label("unit").alias("unit"),
    ]


def build_metric_lines(
    daily_metrics: DataFrame,
    sla_targets: Sequence[SlaTarget],
    metrics: Sequence[Metric],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Explode each daily row into ``rank, process_type, metric_value`` rows without a shuffle."""
    measure_structs = []
    targets_by_facility = defaultdict(list)
    for rank, metric in enumerate(metrics):
        if metric.measure is not None:
            measure_structs.append(
                struct(lit(rank), lit(None), metric.measure).cast(_LINE_SCHEMA)
            )
            continue
        for facility_id, process, minutes in sla_targets:
            targets_by_facility[facility_id].append(
                {"rank": rank, "process_type": process, "metric_value": float(minutes)}
            )

    targets = create_inline_table(
        daily_metrics.sparkSession,
        list(targets_by_facility.items()),
        f"facility_id string, targets array<{_LINE_SCHEMA}>",
    )
    lines_array = concat(array(measure_structs), coalesce("targets", array()))
    return (
        # Safe to broadcast: the targets are in-memory configuration and do not grow with the fact tables.
        daily_metrics.join(broadcast(targets), "facility_id", "left")
        .select(*carry, "date", "facility_id", "region", inline(lines_array))
        .filter(col("metric_value").isNotNull())
    )
