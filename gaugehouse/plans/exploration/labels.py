"""Derive the calendar fields and labels used in reports for each quality event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, day, weekofyear, year

from gaugehouse.functions import dates
from gaugehouse.sources.tables import read_table


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's formatted date and time, calendar labels, epoch seconds and date rebuilt from its parts."""
    event_time = col("event_date")
    return read_table(spark, data_dir, "fact_quality_events").select(
        "event_id",
        dates.date_text(event_time).alias("date_text"),
        dates.time_text(event_time).alias("time_text"),
        dates.month_name(event_time).alias("month_name"),
        dates.weekday_name(event_time).alias("weekday_name"),
        weekofyear(event_time).alias("iso_week"),
        dates.period_label(event_time, "week").alias("week_label"),
        dates.period_label(event_time, "month").alias("month_label"),
        dates.period_label(event_time, "quarter").alias("quarter_label"),
        dates.to_epoch_seconds(event_time).alias("epoch_seconds"),
        dates.date_from_parts(
            year(event_time), dates.month_name(event_time), day(event_time)
        ).alias("rebuilt_date"),
    )
