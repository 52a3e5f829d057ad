"""Weekly and annual rollups of every scorecard metric at facility, region and network level."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnotnull, lit, trunc

from gaugehouse.functions.dates import week_start
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.filters import split_by_value
from gaugehouse.operators.reshape import stack_rows, union_with_source_label
from gaugehouse.plans.facilities.metrics import (
    CUTOFF,
    FacilityTables,
    compute_daily_metrics,
)
from gaugehouse.plans.facilities.scorecard import (
    METRICS,
    Metric,
    metric_labels,
    build_metric_lines,
)
from gaugehouse.plans.facilities.sla import SLA_TARGETS, SlaTarget
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import Warehouse
from gaugehouse.workspace import stage

GRAINS = ("week", "year")

_METRIC_PERIOD = ("rank", "process_type", "grain", "period_start")


def compute_metric_rollups(
    daily_metrics: DataFrame,
    sla_targets: Sequence[SlaTarget] = SLA_TARGETS,
    metrics: Sequence[Metric] = METRICS,
) -> DataFrame:
    """Compute the count, sum, mean and maximum of scorecard values per metric, ``grain``, period and ``level``.

    Scorecard lines are aggregated directly by facility and period, without being numbered or materialized. The
    region and network levels are rolled up from those aggregates.
    """
    period_starts = zip(
        GRAINS, (week_start("date"), trunc("date", "year")), strict=True
    )
    lines = build_metric_lines(daily_metrics, sla_targets, metrics)
    period_lines = stack_rows(
        lines,
        lines.columns,
        [
            {"grain": lit(grain), "period_start": start}
            for grain, start in period_starts
        ],
    )
    value = col("metric_value")
    facility_aggs = {
        "value_count": count("*"),
        "total_value": F.sum(value),
        "max_value": F.max(value),
    }
    facility_stats = stage(
        summarize(
            period_lines, [*_METRIC_PERIOD, "region", "facility_id"], facility_aggs
        ),
        "facility-periods",
    )

    rollup_aggs = {
        "value_count": F.sum("value_count"),
        "total_value": F.sum("total_value"),
        "max_value": F.max("max_value"),
    }
    rollups_by_level = {
        "facility": facility_stats.withColumn(
            "facilities", isnotnull("facility_id").cast("bigint")
        ),
        "region": summarize(
            facility_stats,
            [*_METRIC_PERIOD, "region"],
            rollup_aggs | {"facilities": count("facility_id")},
        ),
        "network": summarize(
            facility_stats,
            _METRIC_PERIOD,
            rollup_aggs | {"facilities": count_distinct("facility_id")},
        ),
    }
    return union_with_source_label(rollups_by_level, "level").select(
        *metric_labels(metrics),
        "grain",
        "period_start",
        "level",
        "region",
        "facility_id",
        "value_count",
        "facilities",
        "total_value",
        (col("total_value") / col("value_count")).alias("mean_value"),
        "max_value",
    )


def publish_rollups(
    warehouse: Warehouse,
    output: str,
    file_format: FileFormat = "parquet",
    cutoff: date = CUTOFF,
    sla_targets: Sequence[SlaTarget] = SLA_TARGETS,
) -> Report:
    """Publish weekly and annual rollups of every scorecard metric at facility, region and network level.

    The report contains the ``week`` and ``year`` tables.
    """
    rollups = compute_metric_rollups(
        compute_daily_metrics(FacilityTables.read(warehouse), cutoff), sla_targets
    )
    return publish_report(split_by_value(rollups, "grain", GRAINS), output, file_format)
