"""Streaming aggregation of daily price candles from new and revised hourly candles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.dates import period_label
from gaugehouse.plans.prices.history import aggregate_daily_candles
from gaugehouse.plans.prices.store import CandleStore
from gaugehouse.sources.stored import BatchId, VersionedTable
from gaugehouse.streaming.feeds import FileFeed, start_foreach_batch


class DailyCandleStream:
    """Incrementally updates daily price candles as hourly candles arrive or are revised.

    Each batch is merged into a ``CandleStore``. A revision can lower a day's high, so affected days are recomputed
    from their hourly candles rather than updated in place.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self.store = CandleStore(spark, location)
        self.days = VersionedTable(
            spark, f"{location}/days", period_label("date", "day")
        )

    def start(self, responses: FileFeed, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting price responses. Invalid ones are quarantined without failing the stream."""
        return start_foreach_batch(
            responses.read(self.spark, "price_responses"),
            self._apply,
            self.location,
            interval,
        )

    def result(self) -> DataFrame:
        """Return the candle for each pair and day across all processed batches."""
        return self.days.read()

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.store.merge(batch_df, batch_id)
        changed_partitions = self.store.hourly.last_changed_parts()
        self.days.replace_parts(
            aggregate_daily_candles(self.store.hourly.read(changed_partitions)),
            changed_partitions,
            batch_id,
        )
