"""Grouped counts, sums and shares. All use partial aggregation, so hot keys are reduced before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    grouping_id,
    struct,
    try_divide,
    when,
)

from gaugehouse.functions.expressions import (
    ColumnOrName,
    column,
    columns,
    lookup,
    alias_columns,
)
from gaugehouse.functions.metrics import percentage, total
from gaugehouse.functions.numbers import exact_mean
from gaugehouse.operators.columns import numeric_columns
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.ranking import descending, top_k


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    drop_null_keys: bool = False,
) -> DataFrame:
    """Compute named aggregates per group. Null keys form groups as in SQL, or are optionally dropped as in pandas."""
    input_df = filter_not_null(df, keys) if drop_null_keys else df
    return input_df.groupBy(columns(keys)).agg(*alias_columns(measures))


def sum_numeric(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every numeric non-key column per group, excluding rows with a null key."""
    totals = {name: total(name) for name in numeric_columns(df) if name not in keys}
    return summarize(df, keys, totals, drop_null_keys=True)


def compute_rounded_means(
    df: DataFrame, keys: Sequence[str], names: Sequence[str], digits: int
) -> DataFrame:
    """Compute exact means of decimal columns, rounded half to even. Reapply with fewer keys to get means of means."""
    return summarize(df, keys, {name: exact_mean(name, digits) for name in names})


def compute_subtotals(
    df: DataFrame,
    levels: Mapping[str, Sequence[str]],
    measures: Mapping[str, Column],
    level_name: str = "level",
) -> DataFrame:
    """Aggregate the measures over several named grouping sets. Keys that are not in a row's grouping set are null."""
    keys = list(dict.fromkeys(key for level in levels.values() for key in level))
    level_by_id = {
        sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in by): name
        for name, by in levels.items()
    }
    grouped = df.groupingSets([columns(by) for by in levels.values()], *columns(keys))
    return grouped.agg(
        lookup(grouping_id(), level_by_id).alias(level_name), *alias_columns(measures)
    ).select(columns([level_name, *keys, *measures]))


def value_counts(
    df: DataFrame, value: ColumnOrName, weight: ColumnOrName | None = None
) -> DataFrame:
    """Return ``value`` and ``row_count`` for each distinct non-null value. Use ``weight`` for pre-aggregated input."""
    row_count = count("*") if weight is None else F.sum(column(weight))
    return (
        df.where(column(value).isNotNull())
        .groupBy(column(value).alias("value"))
        .agg(row_count.alias("row_count"))
    )


def top_k_frequent(
    df: DataFrame, value: ColumnOrName, k: int, weight: ColumnOrName | None = None
) -> DataFrame:
    """Return ``position``, ``value`` and ``row_count`` for the k most frequent values. Ties go to the lower value."""
    return top_k(
        value_counts(df, value, weight),
        k,
        [descending("row_count"), "value"],
        position="position",
    )


def category_shares(
    df: DataFrame, value: ColumnOrName, weight: ColumnOrName | None = None
) -> DataFrame:
    """Return ``value_counts`` with each value's ``share`` of the non-null rows, as used in a pie chart."""
    counts = value_counts(df, value, weight)
    return counts.withColumn(
        "share", try_divide("row_count", counts.agg(F.sum("row_count")).scalar())
    )


def arg_max(df: DataFrame, label: ColumnOrName, value: ColumnOrName) -> DataFrame:
    """Return one row with the maximum's ``label`` and ``value``, or nulls if none exists. Ties go to the lower label."""
    top_entry = F.min(
        when(
            column(value).isNotNull(),
            struct((-column(value)).alias("rank"), column(label).alias("of")),
        )
    )
    return df.agg(top_entry["of"].alias("label"), F.max(column(value)).alias("value"))


def count_unique(value: ColumnOrName) -> Column:
    """Return an aggregate expression for the exact distinct count, counting null as a value."""
    return count_distinct(column(value)) + (count_if(column(value).isNull()) > 0).cast(
        "bigint"
    )


def count_by_band(
    df: DataFrame, value: ColumnOrName, bands: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return ``band`` and ``row_count`` for each named range, with inclusive bounds. Empty bands have a count of 0."""
    counts = [
        count_if(column(value).between(low, high)).alias(band)
        for band, (low, high) in bands.items()
    ]
    return df.agg(*counts).unpivot([], columns(bands), "band", "row_count")


def compute_share_of_parent(
    df: DataFrame,
    parent_keys: Sequence[str],
    child_keys: Sequence[str],
    value: ColumnOrName,
) -> DataFrame:
    """Compute ``child_total``, ``parent_total`` and ``share_pct`` per parent and child.

    Intended for a bounded number of children, such as months in a year, because one task processes all of a parent's.
    """
    totals = summarize(df, [*parent_keys, *child_keys], {"child_total": total(value)})
    totals = totals.withColumn(
        "parent_total",
        F.sum("child_total").over(Window.partitionBy(columns(parent_keys))),
    )
    return totals.withColumn("share_pct", percentage("child_total", "parent_total"))
