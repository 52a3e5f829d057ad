"""Streaming aggregation of approved quality units per facility and day, from events and their review statuses."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gaugehouse.functions.dates import extract_date, period_label
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.filters import filter_since
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.reshape import union_with_source_label
from gaugehouse.plans.facilities.metrics import APPROVED, CUTOFF, FACILITY_DAY
from gaugehouse.sources.stored import BatchId, IdPartitionedTable, VersionedTable
from gaugehouse.streaming.feeds import FileFeed, start_foreach_batch
from gaugehouse.workspace import materialize


class QualityUnitsStream:
    """Incrementally updates approved quality units per facility and day as events and their approvals arrive.

    An approval may arrive any time before or after its event, and duplicates of either any time later, so state can
    never be evicted. A stream-stream join would keep all of it on the executors and shuffle every duplicate of an event
    to one task. Instead, a Parquet ledger stores the deduplicated entries, and each batch reads only the partitions
    containing its event IDs.
    """

    def __init__(
        self, spark: SparkSession, location: str, cutoff: date = CUTOFF
    ) -> None:
        self.spark = spark
        self.location = location
        self.cutoff = cutoff
        self.ledger = IdPartitionedTable(spark, f"{location}/ledger", "event_id")
        self.days = VersionedTable(
            spark, f"{location}/days", period_label("date", "iso_week")
        )

    def start(
        self, events: FileFeed, statuses: FileFeed, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting both feeds."""
        recent_events = filter_since(
            events.read(self.spark, "fact_quality_events"), "event_date", self.cutoff
        )
        approvals = statuses.read(self.spark, "fact_event_status").filter(
            col("status") == APPROVED
        )
        entries = union_with_source_label(
            {"event": recent_events, "approval": approvals.select("event_id")}, "kind"
        )
        return start_foreach_batch(entries, self._apply, self.location, interval)

    def result(self) -> DataFrame:
        """Return ``event_rows`` and ``total_event_units`` for each facility-day across all processed batches."""
        return self.days.read()

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        entries = self._with_history(materialize(batch_df.distinct()))
        is_event = col("kind") == "event"
        approvals = entries.filter(~is_event).select(
            "event_id", col("is_new").alias("newly_approved")
        )
        approved_events = lookup_join(
            entries.filter(is_event), approvals, ["event_id"], "inner"
        )
        increments = approved_events.filter(
            col("is_new") | col("newly_approved")
        ).select(
            "facility_id",
            extract_date("event_date").alias("date"),
            lit(1).alias("event_rows"),
            col("event_units").alias("total_event_units"),
        )
        # Commit the daily totals first: until the ledger commits this batch, a replay flags the same entries as new.
        self.days.merge(
            _sum_by_facility_day(increments), _sum_by_facility_day, batch_id
        )
        self.ledger.append(entries.filter("is_new").drop("is_new"), batch_id)

    def _with_history(self, batch_df: DataFrame) -> DataFrame:
        """Return distinct old and new entries for the batch's event IDs. ``is_new`` flags those not in the ledger."""
        incoming_df = batch_df.withColumn("is_new", lit(True))
        if not self.ledger.part_folders():
            return incoming_df
        ledger_df = self.ledger.read_for(batch_df)
        existing_df = lookup_join(
            ledger_df, batch_df.select("event_id").distinct(), ["event_id"], "semi"
        )
        combined_df = existing_df.withColumn("is_new", lit(False)).unionByName(
            incoming_df
        )
        return materialize(
            summarize(combined_df, batch_df.columns, {"is_new": F.min("is_new")})
        )


def _sum_by_facility_day(rows: DataFrame) -> DataFrame:
    return summarize(
        rows,
        FACILITY_DAY,
        {name: F.sum(name) for name in ("event_rows", "total_event_units")},
    )
