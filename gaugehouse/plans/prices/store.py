"""Persistent table of hourly candles, upserted from overlapping price API responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.dates import period_label
from gaugehouse.plans.prices.history import latest_candles
from gaugehouse.session import run_concurrently
from gaugehouse.sources.candles import (
    decode_responses,
    explode_candles,
    get_rejected_responses,
)
from gaugehouse.sources.stored import BatchId, VersionedTable, iter_pending_batches
from gaugehouse.workspace import materialize


class CandleStore:
    """Upserts batches of overlapping price responses into a persistent table of hourly candles.

    ``hourly`` holds the candles and ``quarantine`` holds deduplicated rejected responses. Both are partitioned by day.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.hourly = VersionedTable(
            spark, f"{location}/hourly", period_label("close_time", "day")
        )
        self.quarantine = VersionedTable(
            spark, f"{location}/quarantine", period_label("fetched_at", "day")
        )

    def merge(self, responses: DataFrame, batch_id: BatchId) -> None:
        """Upsert candles from a batch of responses. If interrupted, retry the same batch to complete the merge."""
        decoded = materialize(decode_responses(responses))
        run_concurrently(
            self.spark,
            [
                partial(
                    self.hourly.merge,
                    explode_candles(decoded),
                    latest_candles,
                    batch_id,
                ),
                partial(
                    self.quarantine.merge,
                    get_rejected_responses(decoded),
                    DataFrame.distinct,
                    batch_id,
                ),
            ],
        )

    def merge_landed(self, landing_dir: str) -> None:
        """Merge all new or partially merged batches from the landing directory."""
        for responses, batch_id in iter_pending_batches(
            landing_dir, "price_responses", self.hourly, self.quarantine
        ):
            self.merge(responses, batch_id)

    def candles(self) -> DataFrame:
        """Return the current candles with their source response metadata."""
        return self.hourly.read().drop("list_position")
