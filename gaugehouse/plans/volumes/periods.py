"""Processed units aggregated by calendar period."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, month, when, year

from gaugehouse.functions.dates import (
    MONTH_NAMES,
    extract_date,
    month_name,
    calendar_name,
    period_label,
)
from gaugehouse.functions.metrics import total
from gaugehouse.functions.numbers import format_millions
from gaugehouse.operators.aggregates import compute_share_of_parent, summarize
from gaugehouse.operators.duplicates import duplicate_report
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.ranking import descending, top_k
from gaugehouse.operators.reshape import melt, union_by_name
from gaugehouse.plans.volumes.counts import filter_units_processed
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import materialize

FOCUS_YEAR = 2025
TOP_DAYS = 10


def period_totals(volumes: DataFrame, focus_year: int = FOCUS_YEAR) -> DataFrame:
    """Return ``grain, period, total, total_label`` by month name, month, quarter, year, focus-year week and top day.

    All grains are rolled up from daily totals, which are materialized when this is called.
    """
    dated_volumes = filter_not_null(
        filter_units_processed(volumes), ["metric_date"]
    ).withColumn("day", extract_date("metric_date"))
    daily_totals = materialize(
        summarize(dated_volumes, ["day"], {"total": total("volume_metric")})
    )
    periods = {
        "month_name": month_name("day", short=True),
        "month": period_label("day", "month"),
        "quarter": period_label("day", "quarter"),
        "year": period_label("day", "year"),
        "week": when(year("day") == focus_year, period_label("day", "week")),
    }
    long_df = melt(
        daily_totals.withColumns(periods), ["total"], list(periods), "grain", "period"
    )
    rolled_up = summarize(
        long_df, ["grain", "period"], {"total": total("total")}, drop_null_keys=True
    )
    top_days = top_k(daily_totals, TOP_DAYS, [descending("total"), "day"])
    top_day_totals = top_days.select(
        lit("top_day"), period_label("day", "day"), "total"
    )
    return rolled_up.union(top_day_totals).withColumn(
        "total_label", format_millions("total")
    )


def month_shares(volumes: DataFrame) -> DataFrame:
    """Return each month's total, the yearly total and the month's percentage of the yearly total."""
    dated_volumes = filter_not_null(filter_units_processed(volumes), ["metric_date"])
    with_year_month = dated_volumes.withColumns(
        {"year": year("metric_date"), "month": month("metric_date")}
    )
    return compute_share_of_parent(
        with_year_month, ["year"], ["month"], "volume_metric"
    ).select(
        "year",
        "month",
        calendar_name("month", MONTH_NAMES).alias("month_name"),
        col("child_total").alias("month_total"),
        col("parent_total").alias("year_total"),
        "share_pct",
    )


def publish_period_totals(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    focus_year: int = FOCUS_YEAR,
) -> Report:
    """Publish processed units by month, week, quarter and year, and the busiest days.

    The report contains ``totals``, partitioned by grain.
    """
    totals = period_totals(source.table("fact_volume"), focus_year)
    return publish_report(
        {"totals": totals}, output, file_format, split_by={"totals": ["grain"]}
    )


def publish_month_shares(
    extracts: Sequence[TableSource], output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Union several extracts of processed units, and publish each month's share of its year.

    Extracts are unioned by column name. The report contains ``month_shares``, ``year_totals`` and the row counts
    with and without ``duplicates``.
    """
    volumes = union_by_name(extract.table("fact_volume") for extract in extracts)
    shares = materialize(month_shares(volumes))
    tables = {
        "month_shares": shares,
        "year_totals": shares.select("year", "year_total").distinct(),
        "duplicates": duplicate_report(volumes),
    }
    return publish_report(tables, output, file_format)
