"""Operators for listing, renaming, dropping and splitting columns."""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from gaugehouse.functions.expressions import column
from gaugehouse.functions.text import split_piece
from gaugehouse.sources.schemas import SchemaError

BLANK_NAME_PREFIX = "temp_col_"


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, NumericType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns, in schema order."""
    return _columns_of_type(df, StringType)


def date_columns(df: DataFrame) -> list[str]:
    """Return the names of the date and timestamp columns, in schema order."""
    return _columns_of_type(df, DateType, TimestampType, TimestampNTZType)


def repair_blank_names(
    names: Sequence[str], prefix: str = BLANK_NAME_PREFIX
) -> list[str]:
    """Replace the k-th blank name with ``<prefix>k`` (``temp_col_k`` by default)."""
    suffixes = count(1)
    return [name if name.strip() else f"{prefix}{next(suffixes)}" for name in names]


def rename_positional(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position. Requires one name per column and no duplicates, ignoring case."""
    if len(names) != len(df.columns):
        raise SchemaError(
            f"{len(names)} names were given for {len(df.columns)} columns"
        )
    duplicates = [
        name
        for name, occurrences in Counter(name.lower() for name in names).items()
        if occurrences > 1
    ]
    if duplicates:
        raise SchemaError(f"column names collide: {', '.join(duplicates)}")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns from a mapping, all at once so that names can be swapped. Unknown names are ignored."""
    return rename_positional(df, [mapping.get(name, name) for name in df.columns])


def lowercase_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``SchemaError`` if any collide."""
    return rename_positional(df, [name.lower() for name in df.columns])


def drop_columns(
    df: DataFrame, names: Collection[str], optional: Collection[str] = ()
) -> DataFrame:
    """Drop the columns in ``names``, which must exist, and any ``optional`` columns that are present."""
    unknown = [name for name in names if name not in df.columns]
    if unknown:
        raise SchemaError(f"cannot drop unknown columns: {', '.join(unknown)}")
    return df.select(
        [
            column(name)
            for name in df.columns
            if name not in names and name not in optional
        ]
    )


def split_column(
    df: DataFrame, name: str, separator: str, into: Sequence[str]
) -> DataFrame:
    """Split a string column into new columns at the same position. Extra parts are dropped; missing ones are null."""
    position = df.columns.index(name)
    selected = [column(col_name) for col_name in df.columns]
    selected[position : position + 1] = [
        split_piece(name, separator, i).alias(alias) for i, alias in enumerate(into)
    ]
    return df.select(selected)


def _columns_of_type(df: DataFrame, *types: type) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, types)]
