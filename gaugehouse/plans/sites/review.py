"""The weekly review: a rate, three summed metrics and the root causes, each as a report of three sheets.

Site-by-week sheets have one column per ISO week, named like ``202507``, in numeric order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, when

from gaugehouse.functions.dates import (
    extract_date,
    iso_week_key,
    time_text,
    weekday_name,
)
from gaugehouse.functions.metrics import total
from gaugehouse.functions.numbers import format_percent
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.filters import filter_not_null, filter_by_key
from gaugehouse.operators.reshape import pivot_sum, pivot_values
from gaugehouse.session import map_concurrently
from gaugehouse.sources.reports import (
    FileFormat,
    Report,
    get_current_report,
    publish_report,
)
from gaugehouse.sources.tables import TableSource, Warehouse
from gaugehouse.workspace import materialize

RATE_METRIC = "metric_a_rate"
SUMMED_METRICS = ("metric_b_value", "metric_c_count", "metric_d_units")
ROOT_CAUSE = "root_cause"
REPORTS = (RATE_METRIC, *SUMMED_METRICS, ROOT_CAUSE)

Sheets = dict[str, DataFrame]


def select_metric_readings(volumes: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Filter to the given metrics and select ``metric, site, week, metric_date, value``."""
    return volumes.filter(col("metric_type").isin(list(metrics))).select(
        col("metric_type").alias("metric"),
        col("facility_id").alias("site"),
        iso_week_key("metric_date").alias("week"),
        "metric_date",
        col("volume_metric").alias("value"),
    )


def aggregate_site_weeks(volumes: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Materialize the sum, count, min and max per metric, site and week, in one pass over all metrics."""
    measures = {
        "value": F.sum("value"),
        "n": count("value"),
        "lowest": F.min("value"),
        "highest": F.max("value"),
    }
    return materialize(
        summarize(
            select_metric_readings(volumes, metrics),
            ["metric", "site", "week"],
            measures,
        )
    )


def build_rate_sheets(volumes: DataFrame, weekly_stats: DataFrame) -> Sheets:
    """Build the rate's ``dashboard``, ``wide`` and ``total`` sheets using the output of ``aggregate_site_weeks``.

    Rates are formatted as whole percentages. A site should report one rate per week; conflicts leave its cell empty.
    """
    readings = select_metric_readings(volumes, [RATE_METRIC])
    rate_stats = filter_by_key(weekly_stats, "metric", RATE_METRIC)
    unique_rate = when(col("lowest") == col("highest"), col("lowest"))
    return {
        "dashboard": readings.drop("metric").withColumn(
            "rate_text", format_percent("value")
        ),
        "wide": pivot_values(
            rate_stats.withColumn("rate_text", format_percent(unique_rate)),
            ["site"],
            "week",
            "rate_text",
        ),
        "total": summarize(
            rate_stats,
            ["site"],
            {"rate_text": format_percent(try_divide(F.sum("value"), F.sum("n")))},
        ),
    }


def find_rate_conflicts(weekly_stats: DataFrame) -> DataFrame:
    """Return the site-weeks from ``aggregate_site_weeks`` that have conflicting rates, with their min and max."""
    rate_stats = filter_not_null(
        filter_by_key(weekly_stats, "metric", RATE_METRIC), ["week"]
    )
    return rate_stats.filter(col("lowest") < col("highest")).select(
        "site", "week", "lowest", "highest"
    )


def build_metric_sheets(
    volumes: DataFrame, weekly_stats: DataFrame, metric: str
) -> Sheets:
    """Build a summed metric's ``dashboard``, zero-filled ``wide`` and ``total`` sheets. Totals include undated rows."""
    readings = select_metric_readings(volumes, [metric])
    metric_stats = filter_by_key(weekly_stats, "metric", metric)
    return {
        "dashboard": readings.select(
            "site", "week", *_calendar_fields("metric_date"), "value"
        ),
        "wide": pivot_sum(metric_stats, ["site"], "week", "value"),
        "total": summarize(metric_stats, ["site"], {"value": total("value")}),
    }


def build_root_cause_sheets(buffer_events: DataFrame) -> Sheets:
    """Build ``dashboard`` and sum lost basis points ``by_process`` and cause, and by cause in ``total_root_cause``."""
    events = buffer_events.withColumnsRenamed(
        {"facility_id": "site", "event_cause": "root_cause"}
    )
    by_process = materialize(
        summarize(events, ["process_path", "root_cause"], {"bps": total("impact_bps")})
    )
    calendar_cols = [
        *_calendar_fields("event_start", "start_"),
        *_calendar_fields("event_end", "end_"),
    ]
    return {
        "dashboard": events.select("*", *calendar_cols),
        "by_process": by_process,
        "total_root_cause": summarize(
            by_process, ["root_cause"], {"bps": total("bps")}
        ),
    }


def publish_weekly_review(
    warehouse: Warehouse,
    output: str,
    file_format: FileFormat = "parquet",
    run_id: str | None = None,
    reports: Sequence[str] = REPORTS,
) -> dict[str, Report]:
    """Publish the five reports of the weekly site review, resuming a run that was stopped.

    Each report is written to a directory named after it. ``run_id`` identifies the run and defaults to a fingerprint of
    the input files, so a restart skips completed reports and publishes the rest, while changed inputs are republished.
    """
    spark = warehouse.spark
    table_names = {
        "fact_buffer_events" if name == ROOT_CAUSE else "fact_volume"
        for name in reports
    }
    tables = warehouse.tables_by_name(*table_names)
    run_id = run_id or warehouse.fingerprint(*table_names)

    def is_up_to_date(report: Report | None) -> bool:
        return report is not None and (report.run_id, report.file_format) == (
            run_id,
            file_format,
        )

    published = {
        name: get_current_report(spark, f"{output}/{name}") for name in reports
    }
    pending = [name for name in reports if not is_up_to_date(published[name])]
    metrics = [name for name in pending if name != ROOT_CAUSE]
    weekly_stats = (
        aggregate_site_weeks(tables["fact_volume"], metrics) if metrics else None
    )

    def publish(name: str) -> Report:
        if name == ROOT_CAUSE:
            sheets = build_root_cause_sheets(tables["fact_buffer_events"])
        elif name == RATE_METRIC:
            sheets = build_rate_sheets(tables["fact_volume"], weekly_stats)
        else:
            sheets = build_metric_sheets(tables["fact_volume"], weekly_stats, name)
        return publish_report(sheets, f"{output}/{name}", file_format, run_id=run_id)

    return published | map_concurrently(spark, publish, pending)


def publish_rate_review(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish each site's weekly rate, and the weeks for which a site reported different rates.

    The report contains the tables from ``build_rate_sheets``, plus ``conflicts``.
    """
    volumes = source.table("fact_volume")
    weekly_stats = aggregate_site_weeks(volumes, [RATE_METRIC])
    return publish_report(
        {
            **build_rate_sheets(volumes, weekly_stats),
            "conflicts": find_rate_conflicts(weekly_stats),
        },
        output,
        file_format,
    )


def _calendar_fields(timestamp_col: str, prefix: str = "") -> list[Column]:
    return [
        extract_date(timestamp_col).alias(f"{prefix}date"),
        time_text(timestamp_col, seconds=True).alias(f"{prefix}time"),
        weekday_name(timestamp_col).alias(f"{prefix}weekday"),
    ]
