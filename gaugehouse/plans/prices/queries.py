"""The price reports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.prices import history
from gaugehouse.sources.tables import Warehouse
from gaugehouse.workspace import new_scratch_path

AS_OF = datetime(2026, 3, 1)


def price_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish and return hourly candles for each market pair, with a seven-day lookback from ``as_of``."""
    report = history.publish_price_history(
        Warehouse(spark, data_dir), new_scratch_path(spark, "prices"), as_of
    )
    return report.table("candles")


def price_response_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the quarantined responses with their rejection reasons."""
    report = history.publish_rejects(
        Warehouse(spark, data_dir), new_scratch_path(spark, "price-rejects")
    )
    return report.table("rejects").select("response_id", "reason", "first_error")
