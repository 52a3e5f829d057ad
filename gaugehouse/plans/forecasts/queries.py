"""The forecast reports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.forecasts import accuracy, downtime, incidents
from gaugehouse.sources.tables import Warehouse, read_table
from gaugehouse.workspace import new_scratch_path


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return daily forecasts vs. actuals per facility, with alignment status at a 5% tolerance."""
    return accuracy.publish_accuracy(
        Warehouse(spark, data_dir), new_scratch_path(spark, "accuracy")
    ).table("accuracy")


def downtime_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per downtime interval."""
    return incidents.get_downtime_intervals(
        read_table(spark, data_dir, "fact_performance")
    )


def forecast_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return daily forecast accuracy joined with downtime and approved incidents."""
    return incidents.publish_incidents(
        Warehouse(spark, data_dir), new_scratch_path(spark, "incidents")
    ).table("combined")


def forecast_miss_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize downtime and incidents by region and forecast alignment status."""
    return incidents.summarize_disruptions_by_alignment(
        *incidents.read_inputs(Warehouse(spark, data_dir))
    )


def downtime_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return contiguous downtime episodes per facility."""
    return downtime.publish_episodes(
        Warehouse(spark, data_dir), new_scratch_path(spark, "episodes")
    ).table("episodes")


def incidents_during_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return approved incidents, each joined to the downtime in progress when it occurred."""
    report = downtime.publish_downtime_incidents(
        Warehouse(spark, data_dir), new_scratch_path(spark, "downtime")
    )
    return report.table("incidents")
