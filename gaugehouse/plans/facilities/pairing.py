"""Analysis of booked hours against buffer events, joining the two logs on facility and weekday.

The results match a many-to-many join on facility and weekday, without materializing the pairs. A row with k matches
contributes k times, so both logs are pre-aggregated by join key and then weighted by match count.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from gaugehouse.functions.dates import (
    WEEKDAY_NAMES,
    extract_date,
    calendar_name,
    weekday_number,
)
from gaugehouse.functions.metrics import total
from gaugehouse.operators.aggregates import count_unique, summarize
from gaugehouse.operators.columns import date_columns, numeric_columns
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.profile import describe_numeric, summarize_dates
from gaugehouse.operators.ranking import by_levels, sort_summary
from gaugehouse.operators.regression import fit_confidence_band, compute_line_moments
from gaugehouse.operators.reshape import melt, union_with_source_label
from gaugehouse.session import run_concurrently
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import stage

STACKED_HOURS = ("metric_a_hours", "metric_b_hours", "metric_c_hours", "metric_d_hours")


def compute_paired_totals(
    performance: DataFrame, buffer_events: DataFrame, same_date: bool = False
) -> DataFrame:
    """Compute each measure's ``total`` over all pairs per weekday, with counts of ``pairs`` and ``facilities``.

    ``same_date`` adds the date to the join key, which prevents long histories from inflating the totals.
    """
    join_keys = ["facility_id", "day_number", *(["date"] if same_date else [])]
    hours_aggs = {
        "hours_rows": count("*"),
        **{name: total(name) for name in STACKED_HOURS},
    }
    event_aggs = {
        "event_rows": count("*"),
        "minutes_affected": total("minutes_affected"),
    }
    joined = summarize(
        _with_join_keys(performance, "start_time"), join_keys, hours_aggs
    ).join(
        summarize(_with_join_keys(buffer_events, "event_start"), join_keys, event_aggs),
        join_keys,
    )
    weekday_totals = joined.groupBy(
        calendar_name("day_number", WEEKDAY_NAMES).alias("weekday")
    ).agg(
        F.sum(col("hours_rows") * col("event_rows")).alias("pairs"),
        (count_distinct("facility_id") if same_date else count("*")).alias(
            "facilities"
        ),
        *(F.sum(col(name) * col("event_rows")).alias(name) for name in STACKED_HOURS),
        F.sum(col("minutes_affected") * col("hours_rows")).alias("minutes_affected"),
    )
    measures = [*STACKED_HOURS, "minutes_affected"]
    unpivoted = melt(
        weekday_totals, ["weekday", "pairs", "facilities"], measures, "measure", "total"
    )
    sorted_totals = sort_summary(
        unpivoted, [by_levels("weekday", WEEKDAY_NAMES), "measure"]
    )
    return sorted_totals.select("weekday", "measure", "total", "pairs", "facilities")


def fit_paired_confidence_band(
    performance: DataFrame, buffer_events: DataFrame
) -> DataFrame:
    """Regress booked loss on minutes affected over all pairs and return the fit with its 95% confidence band."""
    join_keys = ["facility_id", "day_number"]
    match_counts = summarize(
        _with_join_keys(performance, "start_time"), join_keys, {"partners": count("*")}
    )
    moments = compute_line_moments(
        _with_join_keys(buffer_events, "event_start"),
        "minutes_affected",
        "impact_bps",
        join_keys,
    )
    return fit_confidence_band(moments.join(match_counts, join_keys), weight="partners")


def publish_pairing_study(
    hours_log: TableSource,
    event_log: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
) -> Report:
    """Publish booked hours and minutes affected per weekday, joining the two logs on facility and weekday.

    The report contains ``weekday_totals``, a count of ``facilities`` per log, and summary statistics for each log's
    numeric and date columns. Each log is read once.
    """
    projected_logs = [
        _select_measures(hours_log.table("fact_performance")),
        _select_measures(event_log.table("fact_buffer_events")),
    ]
    spark = projected_logs[0].sparkSession
    performance, buffer_events = run_concurrently(
        spark, [partial(stage, df, "log") for df in projected_logs]
    )
    logs = {"performance": performance, "buffer_events": buffer_events}
    summary_tasks = {
        **{
            f"{name}_numbers": partial(describe_numeric, df)
            for name, df in logs.items()
        },
        **{f"{name}_dates": partial(summarize_dates, df) for name, df in logs.items()},
    }
    facility_counts = {
        name: df.agg(count_unique("facility_id").alias("facilities"))
        for name, df in logs.items()
    }
    tables = {
        "weekday_totals": compute_paired_totals(performance, buffer_events),
        "facilities": union_with_source_label(facility_counts, "log"),
        **dict(
            zip(
                summary_tasks,
                run_concurrently(spark, summary_tasks.values()),
                strict=True,
            )
        ),
    }
    return publish_report(tables, output, file_format)


def _select_measures(df: DataFrame) -> DataFrame:
    return df.select("facility_id", *date_columns(df), *numeric_columns(df))


def _with_join_keys(df: DataFrame, start_col: str) -> DataFrame:
    """Drop rows with a null facility or start time, and add the ``date`` and ``day_number`` (weekday) join keys."""
    filtered = filter_not_null(df, ["facility_id", start_col])
    return filtered.withColumns(
        {"date": extract_date(start_col), "day_number": weekday_number(start_col)}
    )
