"""Test helpers for building small tables and comparing results."""

import math
import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from gaugehouse.sources.schemas import SCHEMAS
from gaugehouse.sources.tables import create_inline_table

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "INTEGER[]": "array<int>",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


def data_folder(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def make_table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping[str, Any]]
) -> DataFrame:
    """Build a DataFrame with a warehouse table's schema, filling omitted columns with null."""
    schema = SCHEMAS[table_name]
    return create_inline_table(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def save_table(
    path: Path, table_name: str, records: Sequence[Mapping[str, Any]]
) -> None:
    """Write rows of a warehouse table to one Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(records), to_arrow_schema(SCHEMAS[table_name])), path
    )


def save_warehouse(folder: Path, **tables: Sequence[Mapping[str, Any]]) -> str:
    """Write every warehouse table to ``folder`` and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        save_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def evaluate(
    spark: SparkSession,
    expression: Column,
    values: Sequence[Any],
    data_type: str = "string",
) -> list[Any]:
    """Evaluate an expression on a column ``x`` containing ``values`` and return the results in input order."""
    return [
        row[0]
        for row in create_inline_table(spark, [[v] for v in values], f"x {data_type}")
        .select(expression)
        .collect()
    ]


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match within floating-point tolerance, counting duplicates and ignoring order."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _is_close(*pair) for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} instead of {expected_row}"


def reference_kde(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute a reference Gaussian kernel density estimate and return its grid and densities."""
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    margin = np.ptp(values) / 2
    grid = np.linspace(values.min() - margin, values.max() + margin, 1_000)
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    return grid, kernels.mean(axis=1) / (bandwidth * math.sqrt(2 * math.pi))


def run_sql(sql: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
        )
    return connection.sql(sql)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as a DuckDB query over ``data_dir``."""
    expected = run_sql(sql, data_dir)
    spark_types = [
        DUCKDB_TO_SPARK_TYPES.get(str(duckdb_type)) for duckdb_type in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types, strict=True))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_same_rows(df.collect(), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted ``explain`` output. Calls the JVM directly because redirecting stdout is not thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def count_tasks_per_stage(spark: SparkSession, action: Callable[[], Any]) -> list[int]:
    """Run an action and return the task count for each stage of its jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return [
        info.numTasks
        for info in map(tracker.getStageInfo, stage_ids)
        if info is not None
    ]


def _sort_key(row: tuple) -> list[tuple]:
    exact_values = [
        (index, value)
        for index, value in enumerate(row)
        if value is not None and not isinstance(value, float)
    ]
    rounded_floats = [
        (index, float(f"{value:.7g}"))
        for index, value in enumerate(row)
        if isinstance(value, float)
    ]
    return [tuple(exact_values), tuple(rounded_floats)]


def _is_close(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected
