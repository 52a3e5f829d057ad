import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugehouse.sources.stored import BatchId, IdPartitionedTable, VersionedTable
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "counts"), col("day"))


def add(table, rows, batch_number):
    updates_df = create_inline_table(table.spark, rows, "day string, n bigint")
    table.merge(
        updates_df,
        lambda df: df.groupBy("day").agg(F.sum("n").alias("n")),
        BatchId("feed", batch_number),
    )


def test_merge_rewrites_only_affected_partitions(table):
    add(table, [("mon", 1), ("tue", 1)], 0)
    original_folders = table.part_folders()
    add(table, [("tue", 2), ("wed", 4)], 1)
    assert collect_sorted_rows(table.read()) == [("mon", 1), ("tue", 3), ("wed", 4)]
    assert collect_sorted_rows(table.read(["wed", "sun"])) == [("wed", 4)]
    assert table.part_folders()["mon"] == original_folders["mon"]
    assert table.last_changed_parts() == ["tue", "wed"]


def test_version_without_current_partitions_is_superseded(table):
    for batch_number, day in enumerate(["mon", "tue", "tue"]):
        add(table, [(day, 1)], batch_number)
    assert table.superseded_folders() == [f"{table.location}/v000002"]


def test_reader_sees_batches_committed_by_another_instance(spark, table):
    reader = VersionedTable(spark, table.location)
    for batch_number in range(2):
        add(table, [("mon", 1)], batch_number)
        assert collect_sorted_rows(reader.read()) == [("mon", batch_number + 1)]


def test_batch_replay_is_idempotent(table):
    for batch_number in (0, 1, 1, 0):
        add(table, [("mon", 1)], batch_number)
    assert collect_sorted_rows(table.read()) == [("mon", 2)]


def test_interrupted_batch_leaves_table_unchanged(table, stop_before_commit):
    add(table, [("mon", 1)], 0)
    stop_before_commit("counts")
    with pytest.raises(InterruptedError):
        add(table, [("mon", 2)], 1)
    assert collect_sorted_rows(table.read()) == [("mon", 1)]
    add(table, [("mon", 2)], 1)
    assert collect_sorted_rows(table.read()) == [("mon", 3)]


def test_partitions_support_append_and_truncate(spark, table):
    df = create_inline_table(spark, [("mon", 1), ("tue", 1)], "day string, n bigint")
    table.append(df, BatchId("first"))
    table.append(df, BatchId("second"))
    table.replace_parts(df.limit(0), ["mon"], BatchId("third"))
    assert collect_sorted_rows(table.read()) == [("tue", 1), ("tue", 1)]
    assert table.applied_sources() == ["first", "second", "third"]


def test_append_compacts_partition_exceeding_folder_limit(spark, table, monkeypatch):
    monkeypatch.setattr("gaugehouse.sources.stored.MAX_FOLDERS_PER_PART", 2)
    for batch_number in range(3):
        table.append(
            create_inline_table(spark, [("mon", batch_number)], "day string, n bigint"),
            BatchId("feed", batch_number),
        )
    assert len(table.part_folders()["mon"]) == 1
    assert collect_sorted_rows(table.read()) == [("mon", 0), ("mon", 1), ("mon", 2)]


def test_empty_batch_creates_readable_table(table):
    with pytest.raises(FileNotFoundError):
        table.read()
    add(table, [], 0)
    assert table.read().dtypes == [("day", "string"), ("n", "bigint")]


@pytest.mark.parametrize("id_step", [1, 10**9])
def test_reading_recent_ids_prunes_partitions(spark, tmp_path, id_step):
    def make_ids(start, stop):
        return spark.range(start * id_step, stop * id_step, id_step)

    for batch_number in range(4):
        IdPartitionedTable(spark, str(tmp_path), "id").append(
            make_ids(5_000 * batch_number, 5_000 * (batch_number + 1)),
            BatchId("feed", batch_number),
        )
    pruned_df = IdPartitionedTable(spark, str(tmp_path), "id").read_for(
        make_ids(19_900, 21_000)
    )
    assert pruned_df.intersect(make_ids(19_900, 21_000)).count() == 100
    assert pruned_df.count() < 20_000 / 10
