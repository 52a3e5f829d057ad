"""Approximate nearest neighbours by Euclidean distance, using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots in nearly the same order. Each vector is added to the posting lists of its nearest
pivots, along with each pivot's rank. A query reads the posting lists of its own nearest pivots, orders vectors by
Spearman's footrule between the two rankings, and reranks the top candidates by exact distance.

The index is hash-partitioned by id into shards of bounded size, so neither a hot pivot nor a heavily duplicated vector
can overload a task. Each task holds a shard group (the ``rack`` column) in memory and streams the query blocks through
it, so the index is shuffled once, and each query and its results are shuffled once per shard group.
"""

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from gaugehouse.llm.arrays import find_run_offsets, run_offsets, segment_positions
from gaugehouse.llm.corpus import sample_rows
from gaugehouse.llm.texts import Columns, map_batches, map_groups
from gaugehouse.session import get_cluster_parallelism, cap_task_count
from gaugehouse.workspace import stage

PIVOTS = 1_024
POSTED_PIVOTS = 64
SHARD_ROWS = 8_192
QUERY_BLOCK_ROWS = 1_024
SHARD_GROUP_BYTES = 128 << 20

# Each exact reranking round covers this fraction of a shard, and at least this many candidates per requested neighbour.
ROUND_FRACTION = 1 / 16
ROUND_CANDIDATES_PER_NEIGHBOUR = 10


@dataclass(frozen=True)
class PermutationIndex:
    """The pivots and a materialized table with one row per shard, holding that shard's vectors and inverted index."""

    pivots: np.ndarray
    posted: int
    shards: DataFrame
    shard_count: int
    shard_bytes: int


class _SerializableArrays:
    """Base for dataclasses of arrays that serialize to one binary value, preserving each array's dtype and shape."""

    def stored(self) -> bytes:
        """Serialize the arrays to the format that ``load`` reads."""
        np.savez(buffer := io.BytesIO(), **vars(self))
        return buffer.getvalue()

    @classmethod
    def load(cls, payload: bytes) -> Self:
        """Deserialize the output of ``stored``."""
        return cls(**np.load(io.BytesIO(payload)))


@dataclass(frozen=True)
class Shard(_SerializableArrays):
    """Vectors sorted by id. The posting list of pivot ``p`` is ``members[list_offsets[p]:list_offsets[p + 1]]``.

    A posting's weight is the pivot's position counted from the end of the member's pivot ranking.
    """

    ids: np.ndarray
    vectors: np.ndarray
    list_offsets: np.ndarray
    members: np.ndarray
    weights: np.ndarray

    def footrule(self, ranking: np.ndarray) -> np.ndarray:
        """Return each member's footrule distance from ``ranking``. A missing pivot is ranked just past the end."""
        starts = self.list_offsets[ranking]
        stops = self.list_offsets[ranking + 1]
        posting_slices = [
            slice(start, stop)
            for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
        ]
        members, member_weights = (
            np.concatenate([field[span] for span in posting_slices])
            for field in (self.members, self.weights)
        )
        query_weights = np.repeat(
            np.arange(len(ranking), 0, -1, dtype=member_weights.dtype), stops - starts
        )
        return len(ranking) * (len(ranking) + 1) - 2 * np.bincount(
            members, np.minimum(query_weights, member_weights), len(self.ids)
        )

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        ranking: np.ndarray,
        k: int,
        exhaustive: bool,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and distances of the ``k`` nearest neighbours found.

        The candidate count is adaptive: exact distances are computed in footrule order until a round fails to improve
        the top ``k``.
        """
        candidates = np.argsort(_downcast_counts(self.footrule(ranking)), kind="stable")
        candidates = candidates[self.ids[candidates] != query_id]
        round_size = max(
            math.ceil(ROUND_FRACTION * len(candidates)),
            ROUND_CANDIDATES_PER_NEIGHBOUR * k,
        )
        top_k, distances = candidates[:0], np.zeros(0)
        for start in range(0, len(candidates), round_size):
            num_previous = len(top_k)
            batch = candidates[start : start + round_size]
            top_k = np.concatenate([top_k, batch])
            distances = np.concatenate(
                [distances, np.sqrt(np.square(self.vectors[batch] - query).sum(axis=1))]
            )
            nearest = np.lexsort((top_k, distances))[:k]
            top_k = top_k[nearest]
            distances = distances[nearest]
            if nearest.max() < num_previous and not exhaustive:
                break
        return self.ids[top_k], distances


@dataclass(frozen=True)
class _QueryBlock(_SerializableArrays):
    """A block of queries with the rankings of their nearest pivots."""

    ids: np.ndarray
    vectors: np.ndarray
    orders: np.ndarray

    def answers(self, shards: Sequence[Shard], k: int, exhaustive: bool) -> Columns:
        """Return each query's top ``k`` results across all shards, searching one at a time for CPU cache locality."""
        queries = list(
            zip(
                self.ids,
                self.vectors.astype(float),
                self.orders.astype(np.intp),
                strict=True,
            )
        )
        results = [
            shard.search(*query, k, exhaustive) for shard in shards for query in queries
        ]
        query_ids = np.repeat(
            np.tile(self.ids, len(shards)), [len(ids) for ids, _ in results]
        )
        ids, distances = map(np.concatenate, zip(*results, strict=True))
        order = np.lexsort((ids, distances, query_ids))
        top_k = order[segment_positions(find_run_offsets(query_ids[order])) < k]
        return {
            "query_id": query_ids[top_k],
            "vec_id": ids[top_k],
            "distance": distances[top_k],
        }


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` (as doubles), dropping null ids and null, zero or non-finite vectors."""
    vectors_df = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return vectors_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def build_index(
    df: DataFrame,
    pivots: int = PIVOTS,
    posted: int = POSTED_PIVOTS,
    shard_rows: int = SHARD_ROWS,
) -> PermutationIndex:
    """Index all vectors that pass ``filter_valid_vectors`` and have the most common dimension.

    Only the ``pivots`` are sampled, by hash. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. An empty table gives an empty index.
    """
    valid_df = filter_valid_vectors(df)
    most_common = (
        valid_df.groupBy(size("embedding").alias("length"))
        .count()
        .orderBy(desc("count"), "length")
        .first()
    )
    dim, num_rows = most_common or (1, 0)
    vectors_df = valid_df.filter(size("embedding") == dim)
    pivot_vectors = np.unique(
        _to_embedding_matrix(
            sample_rows(vectors_df, "vec_id", pivots, num_rows).toArrow(), dim
        ),
        axis=0,
    )
    posted = min(posted, len(pivot_vectors))

    def build_shard(group: pa.Table) -> Columns:
        ids, vectors = _deduplicate_by_id(group, dim)
        rankings = _rank_pivots(vectors, pivot_vectors, posted).ravel()
        postings = np.argsort(rankings, kind="stable")
        offsets = run_offsets(np.bincount(rankings, minlength=len(pivot_vectors)))
        members = _downcast_counts(postings // posted)
        weights = _downcast_counts(posted - postings % posted)
        payload = Shard(
            ids, _downcast_vectors(vectors), offsets, members, weights
        ).stored()
        return {
            "shard": group["group"][:1],
            "bytes": [len(payload)],
            "arrays": [payload],
        }

    num_shards = max(1, math.ceil(num_rows / shard_rows))
    schema = "shard int, bytes long, arrays binary"
    shards_df = stage(
        map_groups(
            _assign_hash_groups(vectors_df, num_shards),
            "group",
            build_shard,
            schema,
            num_shards,
        ),
        "permutation-index",
    )
    return PermutationIndex(
        pivot_vectors,
        posted,
        shards_df,
        num_shards,
        shards_df.agg(F.max("bytes")).first()[0] or 1,
    )


def nearest_neighbours(
    queries: DataFrame,
    index: PermutationIndex,
    k: int = 10,
    exhaustive: bool = False,
    block_rows: int = QUERY_BLOCK_ROWS,
    rack_bytes: int = SHARD_GROUP_BYTES,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, distance`` for each query's approximate ``k`` nearest neighbours.

    The row with the query's own id is excluded. Distances are exact, in double precision, and ties go to the smaller
    id. A query that could not have been indexed returns no rows, and queries are deduplicated by id. Other columns are
    ignored. An ``exhaustive`` search scans every vector, so it finds the exact nearest neighbours. ``block_rows`` and
    ``rack_bytes`` affect only performance.
    """
    spark = queries.sparkSession
    pivots = index.pivots
    posted = index.posted
    dim = index.pivots.shape[1]
    valid_df = filter_valid_vectors(queries).filter(size("embedding") == dim)
    num_blocks = max(1, math.ceil(valid_df.count() / block_rows))
    shards_per_group = max(
        1,
        min(
            rack_bytes // index.shard_bytes,
            index.shard_count // get_cluster_parallelism(spark),
        ),
    )
    num_shard_groups = math.ceil(index.shard_count / shards_per_group)

    def build_query_block(group: pa.Table) -> Columns:
        ids, vectors = _deduplicate_by_id(group, dim)
        rankings = _downcast_counts(_rank_pivots(vectors, pivots, posted))
        return {
            "arrays": [_QueryBlock(ids, _downcast_vectors(vectors), rankings).stored()]
        }

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(batch.num_rows)
        )
        for _, group_rows in groupby(rows, lambda row: row["rack"]):
            shards = []
            for row in group_rows:
                if not row["asks"]:
                    shards.append(Shard.load(row["arrays"]))
                elif shards:
                    yield _QueryBlock.load(row["arrays"]).answers(shards, k, exhaustive)

    blocks_df = map_groups(
        _assign_hash_groups(valid_df, num_blocks),
        "group",
        build_query_block,
        "arrays binary",
        num_blocks,
    )
    replicated_df = blocks_df.select(
        explode(sequence(lit(0), lit(num_shard_groups - 1))), lit(True), "arrays"
    )
    shards_df = index.shards.select(
        col("shard") % num_shard_groups, lit(False), "arrays"
    ).toDF("rack", "asks", "arrays")
    colocated_df = (
        shards_df.union(replicated_df)
        .repartitionById(cap_task_count(spark, num_shard_groups), "rack")
        .sortWithinPartitions("rack", "asks")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    candidates_df = map_batches(
        colocated_df, search, "query_id long, vec_id long, distance double"
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "distance"
    ).filter(col("rank") <= k)


def measure_recall(queries: DataFrame, index: PermutationIndex, k: int = 10) -> float:
    """Return recall at ``k`` against an exhaustive search, or 1 if there are no true neighbours."""
    approximate_df = nearest_neighbours(queries, index, k).select(
        "query_id", "vec_id", lit(1.0).alias("hit")
    )
    joined_df = nearest_neighbours(queries, index, k, exhaustive=True).join(
        approximate_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.fillna(0.0, ["hit"]).agg(coalesce(avg("hit"), lit(1.0))).first()[0]


def _assign_hash_groups(df: DataFrame, num_groups: int) -> DataFrame:
    return df.withColumn("group", pmod(xxhash64("vec_id"), lit(num_groups)).cast("int"))


def _downcast_counts(values: np.ndarray) -> np.ndarray:
    """Downcast non-negative integer values to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _downcast_vectors(vectors: np.ndarray) -> np.ndarray:
    """Downcast the vectors to float32 if the conversion is lossless."""
    downcast = vectors.clip(np.finfo(np.float32).min, np.finfo(np.float32).max).astype(
        np.float32
    )
    return downcast if np.array_equal(downcast, vectors) else vectors


def _to_embedding_matrix(table: pa.Table, dim: int) -> np.ndarray:
    return table["embedding"].combine_chunks().flatten().to_numpy().reshape(-1, dim)


def _deduplicate_by_id(table: pa.Table, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    vectors = _to_embedding_matrix(table, dim)
    distinct_ids, first_indices = np.unique(ids, return_index=True)
    if len(distinct_ids) < len(ids):
        order = np.lexsort(vectors.T[::-1])
        first_indices = order[np.unique(ids[order], return_index=True)[1]]
    return distinct_ids, vectors[first_indices]


def _rank_pivots(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """Return the indices of each vector's ``posted`` nearest pivots, nearest first."""
    rankings = np.zeros((len(vectors), posted), np.int32)
    for start in range(0, len(vectors), QUERY_BLOCK_ROWS):
        block = slice(start, start + QUERY_BLOCK_ROWS)
        rankings[block] = np.argsort(
            np.square(pivots).sum(axis=1) - 2 * vectors[block] @ pivots.T, axis=1
        )[:, :posted]
    return rankings
