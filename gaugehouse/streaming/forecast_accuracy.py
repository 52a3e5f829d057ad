"""Streaming aggregation of daily forecast accuracy per facility, including late revisions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.dates import period_label
from gaugehouse.plans.facilities.metrics import CUTOFF
from gaugehouse.plans.forecasts.accuracy import (
    add_totals,
    compute_daily_totals,
    score_totals,
)
from gaugehouse.sources.stored import BatchId, VersionedTable
from gaugehouse.streaming.feeds import FileFeed, start_foreach_batch


class ForecastAccuracyStream:
    """Incrementally updates daily forecast accuracy as forecasts and their late revisions arrive.

    The only state is a table of sums per facility-day, partitioned by week. A native streaming aggregation would keep
    every day in its state store indefinitely, whereas each batch here reads and rewrites only the affected weeks.
    """

    def __init__(
        self, spark: SparkSession, location: str, cutoff: date = CUTOFF
    ) -> None:
        self.spark = spark
        self.location = location
        self.cutoff = cutoff
        self.totals = VersionedTable(
            spark, f"{location}/totals", period_label("forecast_date", "iso_week")
        )

    def start(self, forecasts: FileFeed, interval: str | None = None) -> StreamingQuery:
        """Start or resume ingesting forecasts."""
        return start_foreach_batch(
            forecasts.read(self.spark, "fact_forecast"),
            self._apply,
            self.location,
            interval,
        )

    def result(self) -> DataFrame:
        """Return the accuracy for each facility-day across all processed batches."""
        return score_totals(self.totals.read())

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.totals.merge(
            compute_daily_totals(batch_df, self.cutoff), add_totals, batch_id
        )
