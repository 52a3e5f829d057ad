"""The site reports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``.

The reviews return their published sheets in one long table, whose columns do not depend on the weeks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gaugehouse.operators.reshape import melt, union_with_source_label
from gaugehouse.operators.skew import join_null_safe
from gaugehouse.plans.sites import review, trends
from gaugehouse.sources.reports import Report
from gaugehouse.sources.tables import Warehouse, read_table
from gaugehouse.workspace import new_scratch_path


def site_rate_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate per site and week, with conflicts flagged, and each site's average."""
    report = review.publish_rate_review(
        Warehouse(spark, data_dir), new_scratch_path(spark, "rate-review")
    )
    conflicts = report.table("conflicts").select(
        "site", "week", lit(True).alias("conflict")
    )
    rates = _union_wide_and_total(report, "rate_text")
    return join_null_safe(rates, conflicts, ["site", "week"], "left").fillna(
        False, ["conflict"]
    )


def site_metric_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three summed metrics per site and week, and each site's totals."""
    reports = _publish(spark, data_dir, *review.SUMMED_METRICS)
    return union_with_source_label(
        {
            metric: _union_wide_and_total(report, "value")
            for metric, report in reports.items()
        },
        "metric",
    )


def root_cause_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return basis points lost per process and root cause, and per root cause overall."""
    report = _publish(spark, data_dir, review.ROOT_CAUSE)[review.ROOT_CAUSE]
    return union_with_source_label(
        {sheet: report.table(sheet) for sheet in ("by_process", "total_root_cause")},
        "sheet",
    )


def weekly_review_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full weekly review and return the row count of each of its fifteen tables."""
    reports = _publish(spark, data_dir, *review.REPORTS)
    return union_with_source_label(
        {name: report.row_counts("sheet") for name, report in reports.items()}, "report"
    )


def site_weekly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly time series of the four review metrics for every site."""
    return trends.compute_weekly_series(read_table(spark, data_dir, "fact_volume"))


def site_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week and year-over-year change in each summed metric, per site."""
    return trends.compute_weekly_changes(read_table(spark, data_dir, "fact_volume"))


def _publish(
    spark: SparkSession, data_dir: str, *report_names: str
) -> dict[str, Report]:
    return review.publish_weekly_review(
        Warehouse(spark, data_dir),
        new_scratch_path(spark, "review"),
        reports=report_names,
    )


def _union_wide_and_total(report: Report, value_col: str) -> DataFrame:
    wide_df = report.table("wide")
    long_df = melt(
        wide_df, ["site"], wide_df.columns[1:], "week", value_col
    ).withColumn("week", col("week").cast("int"))
    return union_with_source_label(
        {"wide": long_df, "total": report.table("total")}, "sheet"
    )
