"""Volume reports with default settings."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.plans.volumes import counts
from gaugehouse.sources.tables import read_table


def top_reporting_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 40 facilities that report a count most often."""
    return counts.get_top_reporting_facilities(
        read_table(spark, data_dir, "fact_volume")
    )


def largest_volume_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest individual counts."""
    return counts.get_largest_counts(read_table(spark, data_dir, "fact_volume"))


def weekday_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and box-plot statistics of the counts per weekday."""
    return counts.compute_weekday_box_stats(read_table(spark, data_dir, "fact_volume"))


def facility_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's volume trend, projected four weeks past its last reading."""
    return counts.fit_facility_trends(read_table(spark, data_dir, "fact_volume"))
