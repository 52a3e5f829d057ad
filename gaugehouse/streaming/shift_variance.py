"""Streaming aggregation of planned vs. actual variance per period and shift."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.plans.rates.variance import (
    READING_COLUMNS,
    add_totals,
    compute_shift_variance,
    shift_totals,
)
from gaugehouse.sources.stored import BatchId, VersionedTable
from gaugehouse.streaming.feeds import FileFeed, start_foreach_batch


class ShiftVarianceStream:
    """Incrementally updates planned vs. actual variance per period and shift as export files arrive.

    Each batch is added to exact running totals per period and shift. An export must not be split across batches.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.totals = VersionedTable(spark, f"{location}/totals")

    def start(self, exports: FileFeed, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting export files."""
        export_lines = exports.read(self.spark, "rate_exports").select(*READING_COLUMNS)
        return start_foreach_batch(export_lines, self._apply, self.location, interval)

    def result(self) -> DataFrame:
        """Return the variance summary across all processed batches."""
        return compute_shift_variance(self.totals.read())

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.totals.merge(shift_totals(batch_df), add_totals, batch_id)
