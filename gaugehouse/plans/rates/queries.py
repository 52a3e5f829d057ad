"""The rate reports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gaugehouse.functions.numbers import parse_number
from gaugehouse.operators.charts import build_point_series
from gaugehouse.operators.reshape import with_columns_no_pushdown
from gaugehouse.operators.sampling import sample_n
from gaugehouse.plans.rates import comparison, exports, variance
from gaugehouse.sources.tables import Warehouse, read_table
from gaugehouse.workspace import new_scratch_path


def rate_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted, actual and planned rates by process and time of day, for line charts."""
    return comparison.compute_daily_curves(
        comparison.compute_interval_means(read_table(spark, data_dir, "rate_exports"))
    )


def rate_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deviation of predicted from actual rates, per process and shift pattern."""
    return comparison.compute_prediction_deviation(
        comparison.compute_interval_means(read_table(spark, data_dir, "rate_exports"))
    )


def split_by_process_and_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish rows partitioned by process and shift, and return each partition's row count and line ID range."""
    report = exports.publish_split(
        Warehouse(spark, data_dir), new_scratch_path(spark, "rate-lines")
    )
    return (
        report.table("lines")
        .groupBy("process_group", "shift")
        .agg(
            count("*").alias("row_count"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def shift_variance_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level readings labelled with period and shift, for drilling down into shift variance."""
    return variance.labelled_readings(read_table(spark, data_dir, "rate_exports"))


def rate_export_sample(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible 10% random sample of export rows, with the sample size rounded down."""
    lines = read_table(spark, data_dir, "rate_exports").select(
        "line_id", "export_file", "process_group", "actual_rate"
    )
    return sample_n(lines, lines.count() // 10, "line_id", seed)


def scatter_points(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Return a reproducible sample of up to 500 points per process for plotting actual vs. predicted rates."""
    coordinates = {
        "x": parse_number("predicted_rate"),
        "y": parse_number("actual_rate"),
    }
    points = with_columns_no_pushdown(
        read_table(spark, data_dir, "rate_exports"), coordinates
    )
    return build_point_series(
        points, "x", "y", "line_id", ["process_group"], max_points=500, seed=seed
    )
