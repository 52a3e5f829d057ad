"""Publish and read reports: sets of named tables that are committed together."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from gaugehouse.functions.expressions import columns
from gaugehouse.operators.reshape import union_with_source_label
from gaugehouse.session import run_concurrently
from gaugehouse.sources import csv
from gaugehouse.sources.versions import VersionStore

FileFormat = Literal["parquet", "csv"]

_WRITE_OPTIONS = {"parquet": {}, "csv": csv.WRITE_OPTIONS}


@dataclass(frozen=True)
class Report:
    """A published version of a report. Each table is a plain directory of Parquet or CSV files."""

    spark: SparkSession
    folder: str
    file_format: FileFormat
    schemas: Mapping[str, Any]
    run_id: str | None = None

    @property
    def table_names(self) -> list[str]:
        """The table names, in the order they were published."""
        return list(self.schemas)

    def path(self, name: str) -> str:
        """Return the directory of a table."""
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        """Read a table using the schema it was written with."""
        schema = StructType.fromJson(self.schemas[name])
        if self.file_format == "csv":
            return csv.cast_to_schema(
                csv.read_raw_csv(self.spark, self.path(name), schema.names), schema
            )
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(columns(schema.names))
        )

    def row_counts(self, label_column: str = "table_name") -> DataFrame:
        """Return the ``row_count`` of each table, computed from the written files."""
        counts = {
            name: self.table(name).agg(count("*").alias("row_count"))
            for name in self.table_names
        }
        return union_with_source_label(counts, label_column)


def write_table(
    df: DataFrame,
    path: str,
    file_format: FileFormat = "parquet",
    split_by: Sequence[str] = (),
) -> None:
    """Write a table to a new directory, partitioned by ``split_by``. Fails if the path already exists."""
    if file_format not in _WRITE_OPTIONS:
        raise ValueError(f"unknown file format {file_format!r}")
    df.write.format(file_format).options(**_WRITE_OPTIONS[file_format]).partitionBy(
        *split_by
    ).save(path)


def publish_report(
    tables: Mapping[str, DataFrame],
    location: str,
    file_format: FileFormat = "parquet",
    split_by: Mapping[str, Sequence[str]] | None = None,
    run_id: str | None = None,
) -> Report:
    """Write the tables concurrently, then atomically commit them as the current report at ``location``.

    ``split_by`` maps table names to their partition columns. ``run_id`` is stored in the commit metadata so that a
    restarted run can detect what it has already published.
    """
    spark = next(iter(tables.values())).sparkSession
    version_store = VersionStore(spark, location)
    version = version_store.next()
    metadata = {
        "file_format": file_format,
        "schemas": {name: df.schema.jsonValue() for name, df in tables.items()},
        "run_id": run_id,
    }
    report = Report(spark, version_store.folder(version), **metadata)
    write_tasks = [
        partial(
            write_table,
            df,
            report.path(name),
            file_format,
            (split_by or {}).get(name, ()),
        )
        for name, df in tables.items()
    ]
    run_concurrently(spark, write_tasks)
    version_store.commit(version, metadata)
    return report


def get_current_report(spark: SparkSession, location: str) -> Report | None:
    """Return the latest committed report at ``location``, or None if there is none."""
    version_store = VersionStore(spark, location)
    current = version_store.current()
    if current is None:
        return None
    version, metadata = current
    return Report(spark, version_store.folder(version), **metadata)
