"""Read warehouse tables by name, and move small tables between Spark and the driver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from gaugehouse.session import map_concurrently
from gaugehouse.sources.schemas import conform_to_schema, get_declared_schema


class TableSource(Protocol):
    """A source of input tables for a job, such as ``Warehouse`` or ``CsvSource``."""

    def table(
        self,
        table_name: str,
        column_names: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a table's declared columns, or only ``column_names``. Fails if any of them is missing.

        ``where`` is a row filter made of comparisons on numeric columns. It must reject missing values.
        """


@dataclass(frozen=True)
class Warehouse:
    """Reads input tables from ``<folder>/<name>.parquet``, or from the session catalog if ``folder`` is not set.

    ``names`` maps logical table names to physical ones, such as ``fact_volume`` to ``prod.ops.volumes``.
    """

    spark: SparkSession
    folder: str | None = None
    names: Mapping[str, str] = field(default_factory=dict)

    def location(self, table_name: str) -> str:
        """Return the path or catalog name of a table."""
        name = self.names.get(table_name, table_name)
        return name if self.folder is None else f"{self.folder}/{name}.parquet"

    def table(
        self,
        table_name: str,
        column_names: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read a table and validate it against its declared schema.

        Converting NaN to null blocks predicate pushdown on doubles, so ``where`` is also applied to the raw values.
        """
        read = self.spark.table if self.folder is None else self.spark.read.parquet
        raw_df = read(self.location(table_name))
        schema = get_declared_schema(table_name, column_names)
        unfiltered_df = conform_to_schema(raw_df, schema, table_name)
        return (
            unfiltered_df
            if where is None
            else conform_to_schema(raw_df.filter(where), schema, table_name).filter(
                where
            )
        )

    def tables(self, *table_names: str) -> list[DataFrame]:
        """Read several tables, validating all of them before returning."""
        return list(self.tables_by_name(*table_names).values())

    def tables_by_name(self, *table_names: str) -> dict[str, DataFrame]:
        """Like ``tables``, but return a dict keyed by table name."""
        return map_concurrently(self.spark, self.table, table_names)

    def fingerprint(self, *table_names: str) -> str:
        """Return a hash that changes whenever a table file is added, removed or rewritten. Reads only file metadata."""
        if self.folder is None:
            raise ValueError(
                "only tables in a folder have a fingerprint; name the run instead"
            )
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.location(name) for name in table_names])
        return str(
            files_df.agg(
                bit_xor(xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        )


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read and validate one table from a directory of Parquet tables."""
    return Warehouse(spark, folder).table(table_name)


def create_inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from literal rows, such as config. Arrow gives it a known size and avoids Python tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    column_values = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(column_values), schema)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver. Raises rather than truncating if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows
