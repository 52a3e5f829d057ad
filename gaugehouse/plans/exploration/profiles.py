"""Data profiling queries: column statistics, duplicates and missing values."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from gaugehouse.functions.dates import period_label
from gaugehouse.operators import duplicates, missing, profile, sketches
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.reshape import union_with_source_label, union_by_name
from gaugehouse.session import run_concurrently
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import Warehouse, read_table
from gaugehouse.workspace import new_scratch_path

LARGE_TABLES = (
    "fact_volume",
    "fact_performance",
    "fact_quality_events",
    "fact_event_status",
    "fact_buffer_events",
    "fact_forecast",
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile column types, non-null counts and exact distinct counts for performance, buffer events and companies."""
    tables = Warehouse(spark, data_dir).tables_by_name(
        "fact_performance", "fact_buffer_events", "companies"
    )
    return union_with_source_label(
        {name: profile.schema_profile(df) for name, df in tables.items()}, "table_name"
    )


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each booked hours column."""
    return profile.describe_numeric(read_table(spark, data_dir, "fact_performance"))


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, distinct count and mode of each string column in the rate exports."""
    return profile.describe_text(read_table(spark, data_dir, "rate_exports"))


def describe_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for each forecast column according to its data type."""
    return profile.describe_all(read_table(spark, data_dir, "fact_forecast"))


def summarize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-number summary of each date column in the three log tables to show its time coverage."""
    logs = Warehouse(spark, data_dir).tables(
        "fact_performance", "fact_buffer_events", "fact_quality_events"
    )
    return union_by_name(
        run_concurrently(spark, [partial(profile.summarize_dates, df) for df in logs])
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts before and after full-row deduplication for each large table."""
    tables = Warehouse(spark, data_dir).tables_by_name(*LARGE_TABLES)
    return union_with_source_label(
        {name: duplicates.duplicate_report(df) for name, df in tables.items()},
        "table_name",
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the null mask of ``fact_performance`` and count the rows with each null pattern."""
    mask = missing.null_mask(read_table(spark, data_dir, "fact_performance"))
    return missing.count_null_patterns(
        publish_report({"mask": mask}, new_scratch_path(spark, "mask")).table("mask")
    )


def publish_without_nulls(
    df: DataFrame, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish two versions of a table: ``rows`` drops rows with nulls, and ``columns`` drops columns with nulls."""
    tables = {
        "rows": missing.drop_null_rows(df),
        "columns": missing.drop_null_columns(df),
    }
    if not tables["columns"].columns:
        raise ValueError("every column has gaps, so no table is left without them")
    return publish_report(tables, output, file_format)


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish three raw tables with incomplete rows or columns dropped, and return the output size per strategy."""
    output = new_scratch_path(spark, "complete")

    def publish_and_measure(table_name: str, df: DataFrame) -> DataFrame:
        report = publish_without_nulls(df, f"{output}/{table_name}")
        sizes = union_with_source_label(
            {
                strategy: _size(report.table(strategy))
                for strategy in report.table_names
            },
            "strategy",
        )
        return sizes.select(lit(table_name).alias("table_name"), "*")

    tables = Warehouse(spark, data_dir).tables_by_name(
        "companies", "rate_exports", "price_responses"
    )
    return union_by_name(
        run_concurrently(
            spark,
            [partial(publish_and_measure, name, df) for name, df in tables.items()],
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of facilities and work intervals, per month and overall."""
    performance = filter_not_null(
        read_table(spark, data_dir, "fact_performance"), ["start_time"]
    )
    distinct_keys = {
        "facilities": ["facility_id"],
        "intervals": ["facility_id", "process_name", "start_time", "end_time"],
    }
    return sketches.approx_distinct(
        performance.withColumn("period", period_label("start_time", "month")),
        "period",
        distinct_keys,
    )


def approx_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: facility and process pairs with at least 0.5% of the performance rows."""
    keys = ["facility_id", "process_name"]
    performance = filter_not_null(read_table(spark, data_dir, "fact_performance"), keys)
    return sketches.find_heavy_hitters(
        performance, keys, min_share=0.005
    ).withColumnRenamed("row_count", "estimated_rows")


def _size(df: DataFrame) -> DataFrame:
    return df.agg(
        lit(",".join(df.columns)).alias("kept_columns"),
        count("*").alias("row_count"),
        (count("*") * len(df.columns)).alias("cell_count"),
    )
