"""SparkSession setup for the command-line jobs, and helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Key = TypeVar("Key")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MAX_TASK_WAVES = 64

# No result depends on these settings, so the library also runs in an externally created session.
DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "gaugehouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master is not None:
        builder = builder.master(master)
    return builder.getOrCreate()


def get_cluster_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, for stages whose cost is not proportional to input size."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def cap_task_count(spark: SparkSession, requested_tasks: int) -> int:
    """Cap ``requested_tasks`` to limit scheduling overhead, at the cost of more work per task."""
    return min(requested_tasks, MAX_TASK_WAVES * get_cluster_parallelism(spark))


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that one job's straggler tasks do not leave the cluster idle.

    Results preserve the order of ``actions``. The jobs inherit the caller's job group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Key], Result], keys: Collection[Key]
) -> dict[Key, Result]:
    """Apply ``action`` to each key, such as a table name, using ``run_concurrently`` and return the results by key."""
    return dict(
        zip(
            keys,
            run_concurrently(spark, [partial(action, key) for key in keys]),
            strict=True,
        )
    )
