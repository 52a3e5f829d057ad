"""The CSV exports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.sources.csv import read_csv
from gaugehouse.sources.reports import publish_report
from gaugehouse.sources.schemas import SCHEMAS
from gaugehouse.sources.tables import read_table
from gaugehouse.workspace import new_scratch_path


def csv_text_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the buffer events, including free text, to CSV and read them back. Empty strings become null."""
    events = read_table(spark, data_dir, "fact_buffer_events")
    export = publish_report(
        {"events": events}, new_scratch_path(spark, "event-export"), "csv"
    )
    return read_csv(
        spark, export.path("events"), SCHEMAS["fact_buffer_events"], missing_tokens=[""]
    )
