import zlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from gaugehouse.llm import queries
from gaugehouse.llm.permutation import permute, unpermute
from gaugehouse.llm.sharding import ShardLayout, assign_shards, write_shards
from gaugehouse.sources.tables import create_inline_table
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def test_permutation_round_trips_for_each_size(spark):
    numbers = (
        spark.range(1, 131)
        .toDF("size")
        .withColumn("number", explode(sequence(lit(0), col("size") - 1)))
    )
    permuted = numbers.withColumn(
        "position", permute(col("number"), col("size"), lit(5))
    )
    result = permuted.withColumn(
        "back", unpermute(col("position"), col("size"), lit(5))
    ).toPandas()
    assert (result.back == result.number).all()
    assert all(
        sorted(rows.position) == list(range(size))
        for size, rows in result.groupby("size")
    )


def test_large_layout_maps_slots_to_rows_without_lookup_table(spark):
    layout = ShardLayout(rows=10**15 + 7, shards=1_000, seed=3)
    positions = spark.range(layout.rows - 500, layout.rows).withColumn(
        "position", layout.position(col("id"))
    )
    slots = positions.select("id", *layout.shard_and_slot(col("position")))
    assert (
        slots.where(layout.row_number(slots.shard, slots.slot) == slots.id).count()
        == 500
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_shards_are_balanced_shuffled_and_reproducible(spark):
    ids = spark.range(0, 15_015, 3).toDF("doc_id")
    result = assign_shards(ids, 16).toPandas().sort_values("doc_id", ignore_index=True)
    assert result.row_number.tolist() == list(range(5_005))
    assert sorted(result.slot * 16 + result.shard) == list(range(5_005))
    assert abs(np.corrcoef(result.doc_id, result.slot)[0, 1]) < 0.05
    assert (result.shard.diff() == 0).mean() == pytest.approx(1 / 16, abs=0.015)
    assert collect_sorted_rows(assign_shards(ids.repartition(3), 16)) == list(
        result.itertuples(index=False)
    )
    assert collect_sorted_rows(assign_shards(ids, 16, seed=1)) != list(
        result.itertuples(index=False)
    )


def test_null_and_duplicate_keys_get_unique_slots(spark):
    docs = create_inline_table(
        spark,
        [(None, "a"), (1, None), (1, None), (1, "b"), (0, "")],
        "doc_id long, text string",
    )
    assignments = assign_shards(
        with_conflicting_columns(docs, "shard key row number position"), 2
    )
    assert collect_sorted_rows(assignments.select("shard", "slot")) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
    assert collect_sorted_rows(assignments.select("doc_id", "text", "position")) == [
        (*row, "extra") for row in collect_sorted_rows(docs)
    ]
    assert assign_shards(docs.limit(0), 2).count() == 0


@pytest.mark.usefixtures("like_a_cluster")
def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(300).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    files = sorted(Path(tmp_path, "shards", "shard=1").glob("part-*"))
    assert len(files) > 1
    assert pd.concat(map(pd.read_parquet, files)).slot.tolist() == list(range(100))


def test_assignments_compute_text_size_and_checksum_without_python_udfs(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, "é" * 1_000_000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assignments = queries.shard_assignments(spark, str(tmp_path))
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in enumerate(encoded)
    ]
    assert (
        collect_sorted_rows(assignments.select("doc_id", "size", "text_crc32"))
        == expected
    )
    assert not any(
        operator in get_physical_plan(assignments)
        for operator in ("Python", "Arrow", "Pandas")
    )
