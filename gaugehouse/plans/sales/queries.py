"""The sales reports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.charts import histogram
from gaugehouse.operators.outliers import compute_box_stats
from gaugehouse.plans.sales import breakdowns, profit, revenue
from gaugehouse.sources.tables import Warehouse, read_table
from gaugehouse.workspace import new_scratch_path


def sales_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return counts and shares of sales by time, location, product and category."""
    report = breakdowns.publish_sales_breakdowns(
        Warehouse(spark, data_dir), new_scratch_path(spark, "sales")
    )
    return report.table("breakdowns")


def sales_profit_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each sale's cost, price and profit, with its box-plot band by country and by month."""
    return profit.publish_profit_study(
        Warehouse(spark, data_dir), new_scratch_path(spark, "profit")
    ).table("sales")


def sales_revenue_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box-plot statistics of adjusted revenue per nation and per month of the focus year."""
    return revenue.compute_revenue_box_stats(
        *Warehouse(spark, data_dir).tables("lineitem", "orders", "customer", "nation")
    )


def sales_quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 30-bin histogram of the quantity per sale."""
    return histogram(read_table(spark, data_dir, "lineitem"), "l_quantity", bins=30)


def sales_quantity_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and box-plot statistics of the quantity per sale."""
    return compute_box_stats(read_table(spark, data_dir, "lineitem"), "l_quantity")
