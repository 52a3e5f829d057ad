"""Connected components of an edge list, by repeated local contraction (Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from gaugehouse.llm.texts import Columns, map_batches
from gaugehouse.operators.joins import lookup_join
from gaugehouse.session import cap_task_count
from gaugehouse.workspace import stage

EDGES_PER_TASK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the smallest reachable id) for each node in ``left_id`` or ``right_id``.

    Two contraction steps alternate until no edges remain. The first merges the nodes connected within each partition,
    about ``edges_per_task`` edges at a time. The second merges every node into one of its neighbours, which shrinks the
    graph by a constant factor regardless of its diameter.
    """
    return _find_components(_normalize_edges(edges), edges_per_task, 0)


def _find_components(edges: DataFrame, edges_per_task: int, depth: int) -> DataFrame:
    if not (count := edges.count()):
        return edges.limit(0).toDF("doc_id", "component_id")
    mapping = (
        _contract_neighbours(edges, depth)
        if depth % 2
        else _contract_locally(edges, count, edges_per_task)
    )
    mapping = stage(mapping, "merged-nodes")

    for key in ("left_id", "right_id"):
        edges = (
            lookup_join(edges, mapping.toDF(key, "merged_id"), [key])
            .drop(key)
            .withColumnRenamed("merged_id", key)
        )
    contracted = stage(_normalize_edges(edges).distinct(), "contracted-links")

    roots = _find_components(contracted, edges_per_task, depth + 1).toDF(
        "merged_id", "root"
    )
    nodes = lookup_join(mapping, roots, ["merged_id"]).select(
        "doc_id", coalesce("root", "merged_id").alias("root")
    )
    nodes = stage(nodes, "rooted-nodes")
    if depth % 2 == 0:
        # Local contraction only merges nodes into smaller ids, so each root is already its component's minimum.
        return nodes.toDF("doc_id", "component_id")
    component_ids = nodes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return stage(lookup_join(nodes, component_ids, ["root"]).drop("root"), "components")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge so that ``left_id < right_id``."""
    left, right = (col(name).cast("long") for name in ("left_id", "right_id"))
    return (
        edges.filter(left != right)
        .select(least(left, right), greatest(left, right))
        .toDF("left_id", "right_id")
    )


def _contract_locally(edges: DataFrame, count: int, edges_per_task: int) -> DataFrame:
    """Run union-find within each partition and map every node to its smallest local root.

    Range partitioning co-locates most of a node's edges, but still splits those of a high-degree node across tasks.
    """

    def contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= edges_per_task:
                yield _union_find(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _union_find(pa.Table.from_batches(buffer))

    spark = edges.sparkSession
    num_partitions = cap_task_count(
        spark, max(spark.sparkContext.defaultParallelism, count // edges_per_task + 2)
    )
    local_components = map_batches(
        edges.repartitionByRange(num_partitions, *edges.columns),
        contract_partition,
        "doc_id long, component_id long",
    )
    return local_components.groupBy("doc_id").agg(
        F.min("component_id").alias("merged_id")
    )


def _contract_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = least(
        *(
            struct(xxhash64(lit(seed), name), col(name).alias("id"))
            for name in edges.columns
        )
    )
    candidates = edges.select(
        explode(array(*edges.columns)).alias("doc_id"), min_hash_node.alias("favourite")
    )
    return candidates.groupBy("doc_id").agg(F.min("favourite")["id"].alias("merged_id"))


def _union_find(edges: pa.Table) -> Columns:
    ids, endpoints = np.unique(
        [edges["left_id"].to_numpy(), edges["right_id"].to_numpy()], return_inverse=True
    )
    parent = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return {"doc_id": ids, "component_id": ids[parent]}
