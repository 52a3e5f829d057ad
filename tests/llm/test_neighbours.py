import math

import numpy as np
import pytest

from gaugehouse.llm import neighbours, queries
from gaugehouse.llm.neighbours import Shard, build_index, nearest_neighbours
from gaugehouse.session import get_cluster_parallelism
from gaugehouse.sources.tables import create_inline_table
from tests.llm.corpora import load_sample_table, with_conflicting_columns
from tests.support import data_folder, collect_sorted_rows, count_tasks_per_stage

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(result, vectors):
    """Return recall@10 and assert that distances are exact and sorted. IDs are row indices into ``vectors``."""
    hits = 0
    for query_id, rows in result.sort_values("rank").groupby("query_id"):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        assert rows["rank"].tolist() == list(range(1, 11))
        assert rows.iloc[:, 3].tolist() == pytest.approx(
            sorted(distances[rows.vec_id]), rel=1e-12
        )
        hits += len(set(np.argsort(distances)[:10]) & set(rows.vec_id))
    return hits / len(result)


def test_inverted_index_computes_spearman_footrule():
    rankings = [[0, 1], [1, 0], [2, 0], [2, 3]]
    postings = {
        "list_offsets": [0, 3, 5, 7, 8],
        "members": [0, 1, 2, 0, 1, 2, 3, 3],
        "weights": [2, 1, 1, 1, 2, 2, 2, 1],
    }
    shard = Shard(
        np.arange(4),
        np.zeros(4),
        **{name: np.array(values) for name, values in postings.items()},
    )
    positions = np.array(
        [
            [ranking.index(pivot) if pivot in ranking else 2 for pivot in range(4)]
            for ranking in rankings
        ]
    )
    assert (
        shard.footrule(np.array(rankings[0])).tolist()
        == np.abs(positions - positions[0]).sum(axis=1).tolist()
    )


def test_recall_across_multiple_shards_and_query_blocks(spark):
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(size=(6_000, 24))
        + 3 * rng.normal(size=(5, 24))[rng.integers(0, 5, 6_000)]
    )
    vectors_df = create_inline_table(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, pivots=256, posted=32, shard_rows=2_500)
    indexed_ids = np.concatenate(
        [Shard.load(row.arrays).ids for row in index.shards.collect()]
    )
    assert sorted(indexed_ids) == list(range(len(vectors)))
    result = nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), index, block_rows=100
    ).toPandas()
    assert result.query_id.nunique() == 300
    assert (
        neighbours.measure_recall(vectors_df.where("vec_id % 20 = 0"), index)
        == compute_recall(result, vectors)
        >= 0.95
    )


def test_grouped_shards_return_same_results_with_fewer_tasks(spark):
    num_shards = 4 * get_cluster_parallelism(spark)
    vectors = (
        np.random.default_rng(2).integers(1, 4, size=(20 * num_shards, 6)).astype(float)
    )
    vectors_df = create_inline_table(
        spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA
    )
    query_df = vectors_df.where("vec_id % 20 = 0")
    index = build_index(vectors_df, pivots=16, posted=4, shard_rows=20)
    ungrouped, grouped = (
        nearest_neighbours(query_df, index, block_rows=10, rack_bytes=size)
        for size in (0, 1 << 20)
    )
    assert (
        2 * max(count_tasks_per_stage(spark, grouped.collect))
        < max(count_tasks_per_stage(spark, ungrouped.collect))
        == num_shards
    )
    assert collect_sorted_rows(grouped) == collect_sorted_rows(ungrouped)
    assert grouped.count() == 10 * num_shards


@pytest.mark.parametrize(
    ("step", "stored_as"),
    [(2.0**-20, np.float32), (2.0**-40, np.float64), (1e100, np.float64)],
)
def test_vectors_are_stored_as_float32_only_when_lossless(spark, step, stored_as):
    vectors_df = create_inline_table(
        spark, [(0, [1.0, 1.0]), (1, [1.0 + step, 1.0 + step])], VECTORS_SCHEMA
    )
    index = build_index(vectors_df)
    assert Shard.load(index.shards.first().arrays).vectors.dtype == stored_as
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df.where("vec_id = 0"), index)
    ) == [(0, 1, 1, math.sqrt(2 * step**2))]


def test_recall_on_sample_embeddings(spark):
    vectors = np.stack(
        load_sample_table("embeddings", "sf0.1").sort_values("vec_id").embedding
    ).astype(float)
    result = queries.embedding_neighbours(spark, data_folder("sf0.1")).toPandas()
    assert result.query_id.nunique() == 20
    assert compute_recall(result, vectors) >= 0.9


def test_ties_between_duplicate_vectors_are_broken_by_smallest_id(spark):
    rows = [
        (vec_id, [1.0, 2.0] if vec_id % 3 == 0 else [vec_id, -1.0])
        for vec_id in range(3_000)
    ]
    vectors_df = create_inline_table(spark, rows, VECTORS_SCHEMA)
    result = nearest_neighbours(
        vectors_df.where("vec_id = 6"), build_index(vectors_df, shard_rows=1_000), k=3
    )
    assert collect_sorted_rows(result) == [(6, 1, 0, 0), (6, 2, 3, 0), (6, 3, 9, 0)]


def test_invalid_and_duplicate_rows_are_ignored(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    duplicate_rows = [
        (1, [3.0, 0.0]),
        (1, [3.0, 0.0]),
        (2, [9.0, 9.0]),
        (2, [0.0, 4.0]),
    ]
    rows = [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *duplicate_rows]
    vectors_df = with_conflicting_columns(
        create_inline_table(spark, rows, VECTORS_SCHEMA), "group shard rank distance"
    )
    assert collect_sorted_rows(
        nearest_neighbours(vectors_df, build_index(vectors_df))
    ) == [(1, 1, 2, 5), (2, 1, 1, 5)]
    assert neighbours.filter_valid_vectors(vectors_df).count() == 5


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    index = build_index(create_inline_table(spark, rows, VECTORS_SCHEMA))
    assert (
        nearest_neighbours(
            create_inline_table(spark, [(0, [1.0])], VECTORS_SCHEMA), index
        ).count()
        == 0
    )
