"""Profile missing values and measure the data lost by dropping them. Only null counts as missing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct, when

from gaugehouse.functions.expressions import any_of, column, columns
from gaugehouse.functions.metrics import conditional_rate, percentage, total
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.reshape import melt


def has_nulls(names: Sequence[str]) -> Column:
    """Return a predicate that is true where any of the named columns is null."""
    return any_of(column(name).isNull() for name in names)


def null_mask(df: DataFrame) -> DataFrame:
    """Return a boolean DataFrame with the same shape and column names, true where the value is null."""
    return df.select([column(name).isNull().alias(name) for name in df.columns])


def count_null_patterns(mask_df: DataFrame) -> DataFrame:
    """Return ``pattern, missing_columns, row_count`` from a ``null_mask``. A pattern has a 1 for each null column."""
    counts_df = mask_df.groupBy(columns(mask_df.columns)).agg(count("*").alias("_rows"))
    flags = [column(name).cast("int") for name in mask_df.columns]
    return counts_df.select(
        concat(*(flag.cast("string") for flag in flags)).alias("pattern"),
        sum(flags, lit(0)).alias("missing_columns"),
        col("_rows").alias("row_count"),
    )


def null_flags(names: Sequence[str]) -> Column:
    """Return a row's ``null_mask`` as a struct. It has low cardinality, so grouping by it yields a small table."""
    return struct(*(column(name).isNull().alias(name) for name in names))


def count_nulls(mask_df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``column_name, missing_cells`` from a ``null_mask``. ``weight`` optionally names a row count column."""
    names, row_weight = _flags_and_weight(mask_df, weight)
    counts_df = mask_df.agg(
        *(total(when(column(name), row_weight)).alias(name) for name in names)
    )
    return melt(counts_df, [], names, "column_name", "missing_cells")


def compute_null_drop_impact(
    mask_df: DataFrame, weight: str | None = None
) -> DataFrame:
    """Summarize a ``null_mask`` in one row: the percentages of cells lost by dropping rows or columns with nulls."""
    names, row_weight = _flags_and_weight(mask_df, weight)
    null_column_count = sum((F.max(column(name).cast("int")) for name in names), lit(0))
    return mask_df.agg(
        conditional_rate(any_of(columns(names)), weight=row_weight).alias(
            "pct_lost_dropping_rows"
        ),
        percentage(null_column_count, lit(len(names))).alias(
            "pct_lost_dropping_columns"
        ),
    )


def filter_rows_with_nulls(df: DataFrame) -> DataFrame:
    """Keep rows that contain at least one null."""
    return df.filter(has_nulls(df.columns))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows that contain any null."""
    return filter_not_null(df, df.columns)


def drop_null_columns(df: DataFrame) -> DataFrame:
    """Drop columns that contain any null. Runs one job to collect the non-null count of each column."""
    row_count, *non_null_counts = df.agg(
        count("*"), *(count(column(name)) for name in df.columns)
    ).first()
    return df.select(
        [
            column(name)
            for name, n in zip(df.columns, non_null_counts, strict=True)
            if n == row_count
        ]
    )


def _flags_and_weight(
    mask_df: DataFrame, weight: str | None
) -> tuple[list[str], Column]:
    return [name for name in mask_df.columns if name != weight], (
        lit(1) if weight is None else column(weight)
    )
