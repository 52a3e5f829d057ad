"""Feature encoding for categorical and numeric columns."""

from collections.abc import Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from gaugehouse.functions.expressions import column, first_match
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.ordered import number_rows
from gaugehouse.operators.quantiles import Distribution
from gaugehouse.operators.reshape import column_levels

MISSING_CODE = -1


def code_table(df: DataFrame, name: str) -> DataFrame:
    """Map a column's distinct non-null values to a zero-based ``code`` in sorted order.

    Cardinality can be as high as the row count, so values are numbered in materialized slices and never collected.
    """
    distinct_df = filter_not_null(df, [name]).select(column(name)).distinct()
    return number_rows(distinct_df, [name], "_number").select(
        column(name), (col("_number") - 1).alias("code")
    )


def apply_code_table(df: DataFrame, codes_df: DataFrame, code_name: str) -> DataFrame:
    """Add each row's code from a ``code_table``, using -1 for null and unseen values."""
    name = codes_df.columns[0]
    return lookup_join(df, codes_df.toDF(name, code_name), [name]).fillna(
        MISSING_CODE, [code_name]
    )


def add_category_codes(df: DataFrame, name: str, code_name: str) -> DataFrame:
    """Add each value's zero-based index among the column's sorted distinct values, using -1 for null."""
    return apply_code_table(df, code_table(df, name), code_name)


def one_hot_encode(
    df: DataFrame, name: str, levels: Sequence[Any] | None = None
) -> DataFrame:
    """Append a 0/1 column ``<name>_<level>`` per level. Runs a job to find the sorted levels if they are not given.

    Null is encoded as all zeros. Column names are case-insensitive, so levels that differ only in case get the
    suffixes ``_2``, ``_3`` and so on.
    """
    levels = column_levels(df, name) if levels is None else levels
    used_names = {existing.lower() for existing in df.columns}
    indicators = []
    for level in levels:
        output_name, suffix = f"{name}_{level}", 1
        while output_name.lower() in used_names:
            suffix += 1
            output_name = f"{name}_{level}_{suffix}"
        used_names.add(output_name.lower())
        indicators.append(column(name).eqNullSafe(level).cast("int").alias(output_name))
    return df.select("*", *indicators)


def quantile_bin(df: DataFrame, name: str, labels: Sequence[str]) -> Column:
    """Return an expression that maps each value to its quantile bin label, with ``labels`` in ascending order.

    Exact bin edges are computed eagerly from ``df``, and each bin includes its upper edge. Unlike with ``ntile``,
    equal values share a bin, so bins may be uneven or empty.
    """
    quantiles = {f"edge_{i}": Fraction(i, len(labels)) for i in range(1, len(labels))}
    edges = Distribution.of(df, name).summary(quantiles).select(*quantiles).first()
    value = column(name).cast("double")
    inner_bins = [
        (value <= edge, label) for edge, label in zip(edges, labels[:-1], strict=True)
    ]
    return first_match([*inner_bins, (value.isNotNull(), labels[-1])])
