from types import SimpleNamespace

import pytest

from gaugehouse import workspace
from gaugehouse.session import run_concurrently


def make_stub_session(master, settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_scratch_paths_are_unique_and_under_shared_folder():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first_path, second_path = (
        workspace.new_scratch_path(session, "report") for _ in range(2)
    )
    assert first_path.startswith("hdfs:///shared/gaugehouse/report-")
    assert first_path != second_path


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session("yarn", {}))


def test_run_concurrently_preserves_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("report", "weekly")
    assert run_concurrently(
        spark, [spark.range(3).count, lambda: sc.getLocalProperty("report")]
    ) == [3, "weekly"]
