"""Incremental refresh of the scorecard's date-partitioned daily metrics from new and late-arriving facts."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, weekofyear

from gaugehouse.functions.dates import extract_date, period_label
from gaugehouse.operators.filters import filter_days, filter_since
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.reshape import union_by_name
from gaugehouse.plans.facilities.metrics import (
    APPROVED,
    CUTOFF,
    FacilityTables,
    get_approved_event_ids,
    compute_daily_metrics,
)
from gaugehouse.plans.volumes.counts import filter_units_processed
from gaugehouse.session import get_cluster_parallelism, run_concurrently
from gaugehouse.sources.schemas import SCHEMAS
from gaugehouse.sources.stored import (
    MAX_PARTITIONS_PER_BATCH,
    BatchId,
    IdPartitionedTable,
    VersionedTable,
    list_landing_entries,
)
from gaugehouse.sources.tables import Warehouse, collect_bounded, create_inline_table
from gaugehouse.sources.versions import list_folder

# Date column for each table whose rows affect only the metrics for their own date.
DATE_COLUMN_BY_TABLE = {
    "fact_daily_value": "snapshot_date",
    "fact_performance": "start_time",
    "fact_quality_events": "event_date",
    "fact_buffer_events": "event_start",
}


class MetricsStore:
    """Stored daily facility metrics, refreshed incrementally from batches of new and late-arriving facts.

    A late-arriving row can restate an interval or duplicate an event, so a date is always recomputed from all its
    facts. These are stored under ``facts`` and partitioned by month, except volumes (by week number) and approvals
    (by event ID). ``event_dates`` maps event IDs to their dates. This lets a refresh read only the partitions it needs.

    The cutoff must not change once a location is in use.
    """

    def __init__(
        self, spark: SparkSession, location: str, cutoff: date = CUTOFF
    ) -> None:
        self.spark = spark
        self.cutoff = cutoff
        self.metrics = VersionedTable(
            spark, f"{location}/metrics", period_label("date", "day")
        )
        partition_exprs = {
            name: period_label(date_col, "month")
            for name, date_col in DATE_COLUMN_BY_TABLE.items()
        }
        partition_exprs["fact_volume"] = weekofyear("metric_date").cast("string")
        self.facts = {
            name: VersionedTable(
                spark, f"{location}/facts/{name}", partition_exprs.get(name)
            )
            for name in FacilityTables._fields
        }
        self.approvals = self.facts["fact_event_status"] = IdPartitionedTable(
            spark, f"{location}/facts/approvals", "event_id"
        )
        self.event_dates = IdPartitionedTable(
            spark, f"{location}/event_dates", "event_id"
        )

    def apply(self, batch_dir: str) -> None:
        """Ingest a batch directory containing new rows for any of the seven tables as ``<table>.parquet``.

        The directory name is the batch ID. This is idempotent: reapplying a batch completes an interrupted run and is
        otherwise a no-op. A batch containing ``dim_facility`` triggers a full refresh.
        """
        batch_id = BatchId(batch_dir.rstrip("/").rpartition("/")[2])
        if self.metrics.has_applied(batch_id):
            return
        entries = list_folder(self.spark, batch_dir)
        batch_table_names = [
            name for name in self.facts if f"{name}.parquet" in entries
        ]
        if not batch_table_names:
            raise FileNotFoundError(f"{batch_dir} holds none of the scorecard's tables")

        updates = self._relevant_rows(
            Warehouse(self.spark, batch_dir).tables_by_name(*batch_table_names)
        )
        tables_to_append = [
            name
            for name, table in self.facts.items()
            if name in batch_table_names or not table.applied_sources()
        ]
        append_tasks = [
            partial(self.facts[name].append, updates[name], batch_id)
            for name in tables_to_append
        ]
        new_event_dates = updates["fact_quality_events"].select(
            "event_id", "event_date"
        )
        run_concurrently(
            self.spark,
            [
                *append_tasks,
                partial(self.event_dates.append, new_event_dates, batch_id),
            ],
        )

        if "dim_facility" in batch_table_names:
            tables = FacilityTables(
                *run_concurrently(
                    self.spark, [table.read for table in self.facts.values()]
                )
            )
            stale_partitions = set(self.metrics.part_folders())
        else:
            affected_days = self._affected_days(
                {name: updates[name] for name in batch_table_names}
            )
            tables = self._facts_of(affected_days)
            stale_partitions = {day.isoformat() for day in affected_days}
        self.metrics.replace_parts(
            compute_daily_metrics(tables, self.cutoff),
            stale_partitions,
            batch_id,
            get_cluster_parallelism(self.spark),
        )

    def merge_landed(self, landing_dir: str) -> None:
        """Apply every new or partially applied batch in the landing directory, in name order."""
        for name in list_landing_entries(self.spark, landing_dir):
            self.apply(f"{landing_dir}/{name}")

    def _relevant_rows(
        self, batch_tables: dict[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Return all seven tables without the rows that no metric uses. Tables missing from the batch are empty."""
        tables = {
            name: create_inline_table(self.spark, [], SCHEMAS[name])
            for name in self.facts
        } | batch_tables
        tables["fact_volume"] = filter_since(
            filter_units_processed(tables["fact_volume"]), "metric_date", self.cutoff
        )
        tables["fact_event_status"] = tables["fact_event_status"].filter(
            col("status") == APPROVED
        )
        return tables | {
            name: filter_since(tables[name], date_col, self.cutoff)
            for name, date_col in DATE_COLUMN_BY_TABLE.items()
        }

    def _affected_days(self, updates: dict[str, DataFrame]) -> set[date]:
        """Return the dates of new facts, snapshots whose week number has new volumes, and newly approved events."""
        timestamp_dfs = [
            updates[name].select(date_col)
            for name, date_col in DATE_COLUMN_BY_TABLE.items()
            if name in updates
        ]
        if "fact_volume" in updates:
            weeks = [
                int(week)
                for week in self.facts["fact_volume"].parts_of(updates["fact_volume"])
            ]
            snapshots = self.facts["fact_daily_value"].read().select("snapshot_date")
            timestamp_dfs.append(
                snapshots.filter(weekofyear("snapshot_date").isin(weeks))
            )
        if "fact_event_status" in updates:
            events = self.event_dates.read_for(updates["fact_event_status"])
            approved_events = lookup_join(
                events,
                get_approved_event_ids(updates["fact_event_status"]),
                ["event_id"],
                "semi",
            )
            timestamp_dfs.append(approved_events.select("event_date"))
        dates_df = (
            union_by_name(df.toDF("moment") for df in timestamp_dfs)
            .select(extract_date("moment"))
            .distinct()
        )
        return {
            row[0]
            for row in collect_bounded(
                dates_df, MAX_PARTITIONS_PER_BATCH, "affected days"
            )
        }

    def _facts_of(self, days: Collection[date]) -> FacilityTables:
        """Read only the rows needed to compute the metrics for ``days``."""
        months = {f"{day:%Y-%m}" for day in days}
        weeks = {str(day.isocalendar().week) for day in days}
        daily_facts = {
            name: filter_days(self.facts[name].read(months), date_col, days)
            for name, date_col in DATE_COLUMN_BY_TABLE.items()
        }
        return FacilityTables(
            dim_facility=self.facts["dim_facility"].read(),
            fact_event_status=self.approvals.read_for(
                daily_facts["fact_quality_events"]
            ),
            fact_volume=self.facts["fact_volume"].read(weeks),
            **daily_facts,
        )
