"""Deterministic global shuffle into shards balanced by row count, where each row's location is directly computable.

Rows are numbered in key order, and a Feistel permutation maps each row number to a position in the shuffled corpus.
Positions are assigned to shards round-robin. Only native Spark expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from gaugehouse.functions.expressions import columns
from gaugehouse.llm.permutation import permute, unpermute, integer_divide
from gaugehouse.operators.ordered import number_rows

PLACEMENT_COLUMNS = ("row_number", "shard", "slot")


@dataclass(frozen=True)
class ShardLayout:
    """An invertible mapping from row number to shard and slot that needs no lookup table."""

    rows: int
    shards: int
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shards < 1:
            raise ValueError("there must be at least one shard")

    def position(self, row_number: Column) -> Column:
        """Return a row's position in the shuffled corpus. Row numbers and positions are both zero-based."""
        return permute(row_number, self._size(), self._key())

    def shard_and_slot(self, position: Column) -> list[Column]:
        """Return the shard a position is assigned to and its slot within that shard."""
        shard = (position % self.shards).cast("int")
        return [
            shard.alias("shard"),
            integer_divide(position, self.shards).alias("slot"),
        ]

    def row_number(self, shard: Column, slot: Column) -> Column:
        """Return the row number assigned to the given shard and slot."""
        return unpermute(
            slot.cast("long") * self.shards + shard, self._size(), self._key()
        )

    def _size(self) -> Column:
        return lit(self.rows).cast("long")

    def _key(self) -> Column:
        return lit(self.seed).cast("long")


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add zero-based ``row_number``, ``shard`` and contiguous ``slot`` columns. Shard sizes differ by at most one row.

    The result depends only on the keys and the seed. Null keys sort first; duplicate keys get consecutive row numbers,
    so each row still has a unique slot. Text is ignored, so duplicate texts are distributed like any other rows.
    Existing columns with these three names are overwritten and the rest are preserved. Empty input gives empty output.
    """
    passthrough_cols = df.drop(*PLACEMENT_COLUMNS).columns
    keyed = df.select(
        struct(*columns(key)).alias("key"),
        struct(*columns(passthrough_cols)).alias("row"),
    )
    numbered = number_rows(keyed, ["key"], "number").withColumn(
        "row_number", col("number") - 1
    )
    layout = ShardLayout(df.count(), num_shards, seed)
    with_position = numbered.withColumn("position", layout.position(col("row_number")))
    return with_position.select(
        "row.*", "row_number", *layout.shard_and_slot(col("position"))
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order yields slot order.

    Large shards are written by multiple tasks, depending on their size.
    """
    ordered = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
