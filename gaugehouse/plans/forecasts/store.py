"""Persistent table of the latest forecast version for each facility and hour."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.dates import period_label
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.missing import has_nulls
from gaugehouse.operators.ranking import deduplicate_by_precedence
from gaugehouse.plans.forecasts.accuracy import VALUE_COLUMNS
from gaugehouse.session import run_concurrently
from gaugehouse.sources.stored import BatchId, VersionedTable, iter_pending_batches

FORECAST_KEY = ("facility_id", "forecast_timestamp")

# Keep the latest update. The other columns are tiebreakers that make the result independent of arrival order.
PRECEDENCE = ("last_update_date", *VALUE_COLUMNS, "region")


def current_versions(forecasts: DataFrame) -> DataFrame:
    """Return the latest version for each facility and hour, dropping rows with null keys."""
    valid_forecasts = filter_not_null(forecasts, FORECAST_KEY).select(
        *FORECAST_KEY, "region", "last_update_date", *VALUE_COLUMNS
    )
    return deduplicate_by_precedence(valid_forecasts, FORECAST_KEY, PRECEDENCE)


class ForecastStore:
    """Upserts batches of forecast revisions, keeping the latest version for each facility and hour.

    ``current`` holds the latest versions, partitioned by forecast day. ``quarantine`` holds rows with null keys.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.current = VersionedTable(
            spark, f"{location}/current", period_label("forecast_timestamp", "day")
        )
        self.quarantine = VersionedTable(spark, f"{location}/quarantine")

    def merge(self, revisions: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch of revisions. If interrupted, retry the same batch to complete the merge."""
        run_concurrently(
            self.spark,
            [
                partial(
                    self.current.merge,
                    current_versions(revisions),
                    current_versions,
                    batch_id,
                ),
                partial(
                    self.quarantine.append,
                    revisions.filter(has_nulls(FORECAST_KEY)),
                    batch_id,
                ),
            ],
        )

    def merge_landed(self, landing_dir: str) -> None:
        """Merge all new or partially merged batches from the landing directory."""
        for revisions, batch_id in iter_pending_batches(
            landing_dir, "fact_forecast", self.current, self.quarantine
        ):
            self.merge(revisions, batch_id)
