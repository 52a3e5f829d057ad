import itertools
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gaugehouse.session import build_session
from gaugehouse.sources.versions import VersionStore
from tests.odd_tables import generate_edge_case_tables
from tests.support import get_physical_plan, save_warehouse, session_settings

TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # The suite runs thousands of short jobs, so limiting the JVM to the C1 compiler is faster.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    # Use a zone with daylight saving time to expose results that depend on the session time zone.
    "spark.sql.session.timeZone": "Europe/Berlin",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("gaugehouse-tests", "local[*]", TEST_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small tables are planned like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def written_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every write and checkpoint, since a job's final plan often just scans them."""
    df_class, plans = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def capture_plan(method: Callable) -> Callable:
        def wrapper(df, *args, **kwargs):
            plans.append(get_physical_plan(df))
            return method(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(write)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(checkpoint))
    return plans


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return save_warehouse(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return save_warehouse(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stop_before_commit(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a function that makes one commit to the named directory fail after ``skipped`` successful commits."""

    def inject_failure(folder_name: str, skipped: int = 0) -> None:
        original_commit = VersionStore.commit
        attempts = itertools.count()

        def failing_commit(store: VersionStore, *args: object) -> None:
            if store.location.endswith(f"/{folder_name}") and next(attempts) == skipped:
                raise InterruptedError("stopped before the commit")
            original_commit(store, *args)

        monkeypatch.setattr(VersionStore, "commit", failing_commit)

    return inject_failure
