"""Read a landing directory as a stream and apply its micro-batches to a versioned table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.sources import csv
from gaugehouse.sources.reports import FileFormat
from gaugehouse.sources.schemas import SCHEMAS, conform_to_schema
from gaugehouse.sources.stored import BatchId

_SOURCE = "stream"


class FileFeed(NamedTuple):
    """A streaming file source for one table's landing directory.

    ``files_per_batch`` limits the batch size when there is a backlog; with None, a batch reads all available files.
    ``multiline`` allows line breaks in CSV fields, at the cost of reading each file in a single task.
    """

    folder: str
    file_format: FileFormat = "parquet"
    files_per_batch: int | None = 1_000
    multiline: bool = False

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Return a streaming DataFrame with the table's declared schema. CSV headers must list its columns in order."""
        schema = SCHEMAS[table_name]
        reader = spark.readStream
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.file_format == "csv":
            reader = reader.options(
                **csv.READ_OPTIONS, multiLine=self.multiline, enforceSchema=False
            )
            return csv.cast_to_schema(
                reader.schema(csv.build_string_schema(schema.names)).csv(self.folder),
                schema,
            )
        return conform_to_schema(
            reader.schema(schema).parquet(self.folder), schema, table_name
        )


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, BatchId], None],
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` for each micro-batch.

    The query triggers every ``interval``, such as ``1 minute``; with None, it processes the available files and stops.
    On restart, Spark replays an unfinished batch with the same ID, which versioned tables use to stay idempotent.
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_number: process_batch(
                batch_df, BatchId(_SOURCE, batch_number)
            )
        )
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(**trigger)
        .start()
    )
