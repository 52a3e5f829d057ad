"""Incrementally updated Parquet tables that rewrite only the partitions affected by each batch."""

from collections.abc import Callable, Collection, Iterator
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, percentile_approx, pmod, shiftright
from pyspark.sql.types import StructType

from gaugehouse.operators.skew import salt_hash
from gaugehouse.session import get_cluster_parallelism
from gaugehouse.sources.reports import write_table
from gaugehouse.sources.schemas import SCHEMAS, conform_to_schema
from gaugehouse.sources.tables import collect_bounded, create_inline_table
from gaugehouse.sources.versions import VersionStore, list_folder
from gaugehouse.workspace import materialize

PARTITION_COLUMN = "part"
MAX_PARTITIONS_PER_BATCH = 100_000
MAX_FOLDERS_PER_PART = 32

_MANY_PARTITIONS_THRESHOLD = 64

# An ID-partitioned table's first batch spans about this many ID ranges. Ranges are assigned round-robin to a bounded
# number of partitions.
_INITIAL_ID_RANGES = 8
_MIN_ID_RANGE_BITS = 8
_NUM_ID_PARTITIONS = 8_192


class BatchId(NamedTuple):
    """A batch identifier: the name of a one-off load, or a feed name and its increasing batch number."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _CommitState:
    """Commit metadata: the versions containing each partition's rows, and the last applied batch per source."""

    schema: dict[str, Any] | None = None
    parts: dict[str, list[int]] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)
    last_changed: list[str] = field(default_factory=list)


class VersionedTable:
    """A table partitioned by the expression ``part``, such as a day or week. Defaults to a single partition.

    Each batch writes its changes to a new version, whose commit records the location of every partition and marks the
    batch as applied. A failed batch therefore leaves the previous version readable, and a replayed batch is a no-op.
    ``part`` must evaluate to a non-null string that is safe to use as a directory name.
    """

    def __init__(
        self, spark: SparkSession, location: str, part: Column | None = None
    ) -> None:
        self.spark = spark
        self.location = location
        self._part = lit("all") if part is None else part
        self._versions = VersionStore(spark, location)

    def has_applied(self, batch_id: BatchId) -> bool:
        """Return whether the batch has already been applied."""
        return self._state().applied.get(batch_id.source, -1) >= batch_id.number

    def applied_sources(self) -> list[str]:
        """Return the sources of the applied batches, in first-seen order."""
        return list(self._state().applied)

    def last_changed_parts(self) -> list[str]:
        """Return the partitions changed by the latest batch, which downstream tables must recompute."""
        return self._state().last_changed

    def part_folders(self) -> dict[str, list[str]]:
        """Return the current data directories of each partition."""
        return self._folders(self._state())

    def superseded_folders(self) -> list[str]:
        """Return older version directories that no partition references. No others are safe to delete, however old."""
        current = self._versions.current()
        if current is None:
            return []
        latest_version, metadata = current
        live_versions = {
            version
            for versions in _CommitState(**metadata).parts.values()
            for version in versions
        }
        return [
            self._versions.folder(version)
            for version in self._versions.started()
            if version < latest_version and version not in live_versions
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``."""
        state = self._state()
        if state.schema is None:
            raise FileNotFoundError(f"no batch has been stored at {self.location}")
        schema = StructType.fromJson(state.schema)
        selected_folders = [
            folders
            for partition, folders in self._folders(state).items()
            if partitions is None or partition in partitions
        ]
        paths = [folder for folders in selected_folders for folder in folders]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_inline_table(self.spark, [], schema)
        )

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``. Triggers a Spark job."""
        partition_rows = collect_bounded(
            df.select(self._part).distinct(),
            MAX_PARTITIONS_PER_BATCH,
            "parts in one batch",
        )
        return {row[0] for row in partition_rows}

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append rows. Existing rows are rewritten only to compact partitions spread over too many directories."""
        fragmented = [
            partition
            for partition, versions in self._state().parts.items()
            if len(versions) >= MAX_FOLDERS_PER_PART
        ]
        self.replace_parts(
            self.read(fragmented).unionByName(df) if fragmented else df,
            fragmented,
            batch_id,
        )

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: BatchId,
    ) -> None:
        """Upsert ``updates_df`` into the affected partitions.

        ``merge_fn`` reduces existing and new rows to one row per key. All rows for a key must be in the same partition.
        """
        if self.has_applied(batch_id):
            return
        updates_df = materialize(updates_df)
        partitions = self.parts_of(updates_df)
        if partitions & self._state().parts.keys():
            updates_df = self.read(partitions).unionByName(updates_df)
        num_write_tasks = (
            get_cluster_parallelism(self.spark)
            if len(partitions) >= _MANY_PARTITIONS_THRESHOLD
            else None
        )
        self.replace_parts(merge_fn(updates_df), partitions, batch_id, num_write_tasks)

    def replace_parts(
        self,
        df: DataFrame,
        partitions: Collection[str],
        batch_id: BatchId,
        num_write_tasks: int | None = None,
    ) -> None:
        """Atomically truncate ``partitions`` and append ``df``. Existing files in other partitions are untouched.

        Small partitions are coalesced into one file and large ones are split across tasks. The task count depends on
        the data size unless ``num_write_tasks`` is set, which helps when writing hundreds of small partitions.
        """
        if self.has_applied(batch_id):
            return
        state = self._state()
        version = self._versions.next()
        folder = self._versions.folder(version)
        labelled_df = df.withColumn(PARTITION_COLUMN, self._part)
        if num_write_tasks is None:
            repartitioned_df = labelled_df.hint("rebalance", PARTITION_COLUMN)
        else:
            salted_df = labelled_df.withColumn("_spread", salt_hash(df))
            repartitioned_df = salted_df.repartitionByRange(
                num_write_tasks, PARTITION_COLUMN, "_spread"
            ).drop("_spread")
        write_table(repartitioned_df, folder, split_by=[PARTITION_COLUMN])
        written_partitions = [
            name.partition("=")[2]
            for name in list_folder(self.spark, folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

        partition_versions = {
            partition: versions
            for partition, versions in state.parts.items()
            if partition not in partitions
        }
        partition_versions |= {
            partition: [*partition_versions.get(partition, []), version]
            for partition in written_partitions
        }
        applied_batches = {**state.applied, batch_id.source: batch_id.number}
        changed_partitions = sorted({*partitions, *written_partitions})
        self._versions.commit(
            version,
            asdict(
                _CommitState(
                    df.schema.jsonValue(),
                    partition_versions,
                    applied_batches,
                    changed_partitions,
                )
            ),
        )

    def _state(self) -> _CommitState:
        current = self._versions.current()
        return _CommitState() if current is None else _CommitState(**current[1])

    def _folders(self, state: _CommitState) -> dict[str, list[str]]:
        return {
            partition: [
                f"{self._versions.folder(version)}/{PARTITION_COLUMN}={partition}"
                for version in versions
            ]
            for partition, versions in state.parts.items()
        }


class IdPartitionedTable(VersionedTable):
    """A growing table partitioned by ranges of an integer ID, for efficient lookups by ID.

    The range size is derived from the ID distribution of the first batch and then persisted in the partition names.
    With monotonically increasing IDs, whether dense or sparse, each batch touches only a few partitions.
    """

    def __init__(self, spark: SparkSession, location: str, key: str) -> None:
        super().__init__(spark, location)
        self._key = col(key)

    def append(self, df: DataFrame, batch_id: BatchId) -> None:
        """Append rows. IDs must not be null."""
        self._divide(df)
        super().append(df, batch_id)

    def read_for(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that could contain the IDs in ``df``. Triggers a Spark job."""
        if not self.part_folders():
            return self.read()
        self._divide(df)
        return self.read(self.parts_of(df))

    def _divide(self, df: DataFrame) -> None:
        if existing_partition := next(iter(self._state().parts), None):
            range_bits = int(existing_partition.partition("-")[0])
        else:
            deciles = df.agg(percentile_approx(self._key, [0.1, 0.9])).first()[0] or [
                0,
                0,
            ]
            range_bits = max(
                ((deciles[1] - deciles[0]) // _INITIAL_ID_RANGES).bit_length(),
                _MIN_ID_RANGE_BITS,
            )
        partition_number = pmod(
            shiftright(self._key, range_bits), lit(_NUM_ID_PARTITIONS)
        )
        self._part = concat(lit(f"{range_bits}-"), partition_number.cast("string"))


def list_landing_entries(spark: SparkSession, landing_path: str) -> list[str]:
    """List a landing directory in sorted order, skipping in-progress uploads (names starting with ``_`` or ``.``)."""
    return sorted(
        name
        for name in list_folder(spark, landing_path)
        if not name.startswith(("_", "."))
    )


def iter_pending_batches(
    landing_path: str, table_name: str, *targets: VersionedTable
) -> Iterator[tuple[DataFrame, BatchId]]:
    """Yield each landed batch (a Parquet file or subdirectory) that at least one target has not yet applied."""
    spark = targets[0].spark
    processed = set.intersection(*(set(target.applied_sources()) for target in targets))
    for name in list_landing_entries(spark, landing_path):
        if name not in processed:
            yield conform_to_schema(
                spark.read.parquet(f"{landing_path}/{name}"), SCHEMAS[table_name], name
            ), BatchId(name)
