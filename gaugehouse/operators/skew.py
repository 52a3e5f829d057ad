"""Data skew handling: detect hot keys and salt them across multiple tasks."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    DateType,
    IntegralType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from gaugehouse.functions.expressions import all_of, column, columns
from gaugehouse.session import get_cluster_parallelism, cap_task_count
from gaugehouse.workspace import materialize

ROWS_PER_TASK = 1_000_000

# A task that pipelines several sorts and aggregations holds all their buffers at once, so it gets fewer rows.
ROWS_PER_SWEEP = ROWS_PER_TASK // 8

# Hash partitioning is only balanced if each task receives several groups.
_GROUPS_PER_TASK = 4

# At this row count, a table with a few key and numeric columns takes tens of megabytes.
BROADCAST_ROWS = 1_000_000

# Expected number of sampled rows for a key at the hot key threshold, enough to estimate its size to within 10%.
_SAMPLE_HITS = 100

_STABLE_TYPES = (IntegralType, StringType, DateType, TimestampType, TimestampNTZType)


def salt_hash(df: DataFrame) -> Column:
    """Return a row hash for salting that also distinguishes duplicate rows read by different tasks.

    A task retried after executor loss must send every row to the same partition as before. The hash therefore does
    not depend on row order or on floating-point columns, whose low-order bits vary with summation order.
    """
    stable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _STABLE_TYPES)
    ]
    return xxhash64(spark_partition_id(), *columns(stable_cols))


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join in which null keys match each other, as they do in ``groupBy``."""
    key_aliases = {name: f"_right_key_{position}" for position, name in enumerate(on)}
    join_condition = all_of(
        column(name).eqNullSafe(column(alias)) for name, alias in key_aliases.items()
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def broadcast_if_small(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows; larger tables are left to shuffle.

    Assumes narrow rows. Triggers a count unless the row count is passed in ``rows``.
    """
    return (
        broadcast(df)
        if (df.count() if rows is None else rows) <= BROADCAST_ROWS
        else df
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the number of salt buckets (``_blocks``) for each.

    One side of a join is salted and the other is replicated across all salt values. Adding the salt to the join key
    then gives the same result as the unsalted join. Salts for hot keys start at 1; all other keys use salt 0.
    """

    keys: Sequence[str]
    blocks: DataFrame

    def scatter(self, df: DataFrame, block: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        salt = coalesce(pmod(block, "_blocks") + 1, lit(0))
        return (
            self._with_blocks(df.withColumn(block, salt_hash(df)))
            .withColumn(block, salt)
            .drop("_blocks")
        )

    def replicate(self, df: DataFrame, block: str) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        salts = coalesce(sequence(lit(1), "_blocks"), array(lit(0)))
        return self._with_blocks(df).withColumn(block, explode(salts)).drop("_blocks")

    def _with_blocks(self, df: DataFrame) -> DataFrame:
        return join_null_safe(df, self.blocks, self.keys, "left")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> HotKeys | None:
    """Return the keys with more than ``rows_per_task`` rows, or None. Runs one job over the key columns.

    Row counts are estimated from a sample. The estimates only affect partitioning, never query results.
    """
    fraction = min(1.0, _SAMPLE_HITS / rows_per_task)
    counts = (
        df.select(columns(keys))
        .sample(fraction, seed=0)
        .groupBy(columns(keys))
        .agg(count("*").alias("_rows"))
    )
    return find_hot_keys_from_counts(
        counts, keys, col("_rows") / fraction, rows_per_task
    )


def find_hot_keys_from_counts(
    sizes: DataFrame, keys: Sequence[str], rows: Column, rows_per_task: int
) -> HotKeys | None:
    """Find hot keys from precomputed counts. ``sizes`` has one row per key, and ``rows`` gives its row count."""
    hot_df = sizes.select(
        *columns(keys), ceil(rows / rows_per_task).alias("_blocks")
    ).filter(col("_blocks") > 1)
    num_hot_keys = hot_df.count()
    return (
        HotKeys(keys, broadcast_if_small(materialize(hot_df), num_hot_keys))
        if num_hot_keys
        else None
    )


def split_by_group_size(
    tables: Sequence[DataFrame], by: Sequence[str], fanouts: Sequence[int], rows: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each table into rows from small groups and rows from large groups. Runs one job over the key columns.

    Small groups are co-partitioned across all tables, so aggregates and windows within them need no further shuffle.
    ``fanouts`` gives each table's output rows per input row, and ``rows`` is the job's total row count after fan-out.

    A group is large if it exceeds a quarter of a task's rows, so only a few keys per task are broadcast at any scale.
    As in ``find_hot_keys``, sizes are estimated and only affect partitioning.
    """
    spark = tables[0].sparkSession
    num_partitions = max(
        get_cluster_parallelism(spark),
        cap_task_count(spark, math.ceil(rows / ROWS_PER_SWEEP)),
    )
    threshold = max(1, rows / num_partitions / _GROUPS_PER_TASK)
    samples = []
    for table, fanout in zip(tables, fanouts, strict=True):
        fraction = min(1.0, max(fanout, 1) * _SAMPLE_HITS / threshold)
        samples.append(
            table.select(*columns(by), lit(fanout / fraction).alias("_rows")).sample(
                fraction, seed=0
            )
        )
    group_sizes = (
        reduce(DataFrame.union, samples)
        .groupBy(columns(by))
        .agg(F.sum("_rows").alias("_rows"))
    )
    large_groups = broadcast(materialize(group_sizes.filter(col("_rows") > threshold)))
    return (
        [
            join_null_safe(table, large_groups, by, "anti").repartition(
                num_partitions, *columns(by)
            )
            for table in tables
        ],
        [join_null_safe(table, large_groups, by, "semi") for table in tables],
    )
