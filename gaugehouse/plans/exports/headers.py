"""Normalize blank, mixed-case or malformed column names in CSV exports."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.columns import (
    drop_columns,
    lowercase_names,
    rename_columns,
    rename_positional,
    repair_blank_names,
)
from gaugehouse.sources.csv import read_raw_csv, read_header, validate_headers_match
from gaugehouse.sources.reports import FileFormat, Report, publish_report


def read_with_raw_header(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV as strings with its header unchanged. Column names may be blank or duplicated until repaired."""
    validate_headers_match(spark, path)
    header = read_header(spark, path)
    placeholders = [f"_c{index}" for index in range(len(header))]
    return read_raw_csv(spark, path, placeholders, check_headers=False).toDF(*header)


def repair_by_name(
    df: DataFrame,
    renames: Mapping[str, str] | None = None,
    drop: Collection[str] = (),
    drop_if_present: Collection[str] = (),
) -> DataFrame:
    """Fill in blank column names, lowercase all names, then rename and drop columns by their lowercase names.

    Raises an error if two names collide or a column in ``drop`` does not exist.
    """
    normalized = lowercase_names(df.toDF(*repair_blank_names(df.columns)))
    return drop_columns(
        rename_columns(normalized, renames or {}), drop, drop_if_present
    )


def publish_repaired(
    spark: SparkSession,
    source_path: str,
    output: str,
    positional_names: Sequence[str],
    renames: Mapping[str, str] | None = None,
    drop: Collection[str] = (),
    drop_if_present: Collection[str] = (),
    file_format: FileFormat = "parquet",
) -> Report:
    """Publish a CSV export repaired ``by_name``, and renamed ``by_position`` for consumers that rely on column order."""
    raw = read_with_raw_header(spark, source_path)
    tables = {
        "by_name": repair_by_name(raw, renames, drop, drop_if_present),
        "by_position": rename_positional(raw, positional_names),
    }
    return publish_report(tables, output, file_format)
