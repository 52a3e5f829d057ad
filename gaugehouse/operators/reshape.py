"""Union, pivot and unpivot operations."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    struct,
    when,
)

from gaugehouse.functions.expressions import column, columns, alias_columns, quoted
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.sources.tables import collect_bounded

MAX_GENERATED_COLUMNS = 10_000


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def union_with_source_label(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Apply ``union_by_name``, adding a leading column that identifies each row's source table."""
    return union_by_name(
        df.select(lit(name).alias(label), "*") for name, df in tables.items()
    )


def melt(
    df: DataFrame,
    ids: Sequence[str],
    names: Sequence[str],
    variable: str = "variable",
    value: str = "value",
) -> DataFrame:
    """Unpivot to one row per input row and named column, keeping nulls. Returns no rows if ``names`` is empty."""
    if not names:
        return df.select(
            *columns(ids), lit(None).alias(variable), lit(None).alias(value)
        ).limit(0)
    return df.unpivot(columns(ids), columns(names), variable, value)


def stack_rows(
    df: DataFrame, ids: Sequence[str], rows: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Explode each input row into one row per mapping in ``rows``, in a single scan.

    Every mapping must define expressions for the same column names.
    """
    return df.select(
        *columns(ids), inline(array(*(struct(alias_columns(row)) for row in rows)))
    )


def with_columns_no_pushdown(
    df: DataFrame, expressions: Mapping[str, Column]
) -> DataFrame:
    """Add or replace columns while blocking predicate pushdown on them.

    Use this for expensive expressions, such as parsers, that downstream steps filter on. Spark pushes a filter below a
    projection by inlining the expressions, which evaluates them again. It does not push a filter below the generator
    that produces these columns.
    """
    return stack_rows(
        df, [name for name in df.columns if name not in expressions], [expressions]
    )


def column_levels(df: DataFrame, name: str) -> list[Any]:
    """Collect the sorted distinct non-null values of a pivot column. Runs a job and fails if there are too many."""
    distinct_df = filter_not_null(df, [name]).select(column(name)).distinct()
    return sorted(
        row[0]
        for row in collect_bounded(
            distinct_df, MAX_GENERATED_COLUMNS, f"different values of {name}"
        )
    )


def pivot_values(
    cells: DataFrame,
    ids: Sequence[str],
    names_from: str,
    value: str,
    levels: Sequence[Any] | None = None,
    fill_value: Any = None,
) -> DataFrame:
    """Pivot a table with one row per cell, using ``fill_value`` for empty cells. Duplicate cells fail the job.

    Columns follow ``levels``, by default the sorted values of ``names_from``, so week 2 comes before week 10. Each
    row's cells are collected into a map with at most one entry per column, so strings cost the same as numbers.
    """
    levels = column_levels(cells, names_from) if levels is None else levels
    entry = when(
        column(names_from).isin(list(levels)), struct(column(names_from), column(value))
    )
    grouped_df = cells.groupBy(columns(ids)).agg(
        map_from_entries(collect_list(entry)).alias("_cells")
    )
    cell_map = col("_cells")
    fill = lit(fill_value)
    return grouped_df.select(
        *columns(ids),
        *(coalesce(cell_map[level], fill).alias(str(level)) for level in levels),
    )


def pivot_sum(
    df: DataFrame,
    ids: Sequence[str],
    names_from: str,
    value: str,
    levels: Sequence[Any] | None = None,
) -> DataFrame:
    """Pivot and sum ``value``, filling empty cells with 0. Rows with a null pivot key or value are excluded."""
    non_null_df = filter_not_null(df, [names_from, value])
    levels = column_levels(non_null_df, names_from) if levels is None else levels
    wide_df = (
        non_null_df.groupBy(columns(ids))
        .pivot(quoted(names_from), list(levels))
        .agg(F.sum(column(value)))
    )
    return wide_df.fillna(0, [quoted(str(level)) for level in levels])
