"""Store intermediate data in the cluster's shared directory so that it survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Parquet readers and writers buffer a whole row group in memory.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugehouse-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/gaugehouse/{purpose}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that several steps can reuse it."""
    sc = df.sparkSession.sparkContext
    shared_dir = get_shared_folder(df.sparkSession)
    if urlparse(shared_dir).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(shared_dir)
    return df.checkpoint(eager=True)


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as Parquet for compression, column pruning and predicate pushdown."""
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged_blocks(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Stage very wide rows in small row groups. Read them only within the context: the files are deleted on exit."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession, purpose)
    df.write.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(path, mode="errorifexists")
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ).delete(hadoop_path, True)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files after each action instead of waiting for garbage collection.

    This lowers peak disk usage for jobs that stage the result of each large shuffle and never reuse its shuffle files.
    """
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)
