"""Equi-joins that stay parallel when join keys are skewed.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, which is not the case
when one side is an aggregate. It also relies on input size, a poor guide when a join fans out. These joins detect and
salt hot keys explicitly. Without hot keys they are plain joins, which Spark broadcasts if one side is small.
"""

import math
import operator
from collections.abc import Sequence
from functools import partial, reduce
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    monotonically_increasing_id,
    try_divide,
)

from gaugehouse.functions.expressions import column, columns
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.skew import (
    ROWS_PER_TASK,
    HotKeys,
    find_hot_keys,
    find_hot_keys_from_counts,
    join_null_safe,
    is_auto_broadcastable,
)
from gaugehouse.session import get_cluster_parallelism, run_concurrently, cap_task_count
from gaugehouse.workspace import materialize

# Joining two blocks of this size produces a million rows, a reasonable load for one task.
ROWS_PER_BLOCK = 1_000


def lookup_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: Literal["left", "inner", "semi", "anti"] = "left",
    nulls_match: bool = False,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Join a possibly skewed fact table to a lookup table of any size that has few rows per key.

    Runs one sampling job over the fact table, unless the lookup table is small enough for Spark to broadcast.
    """
    hot_keys = (
        None
        if is_auto_broadcastable(lookup_df)
        else find_hot_keys(facts_df, on, rows_per_task)
    )
    return salted_join(facts_df, lookup_df, on, hot_keys, how, nulls_match)


def salted_join(
    facts_df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    hot_keys: HotKeys | None,
    how: Literal["left", "inner", "semi", "anti"] = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Perform a ``lookup_join`` with precomputed hot keys. Does not trigger a Spark job."""
    join = join_null_safe if nulls_match else DataFrame.join
    if hot_keys is None:
        joined_df = join(facts_df, lookup_df, list(on), how)
    else:
        joined_df = join(
            hot_keys.scatter(facts_df, "_block"),
            hot_keys.replicate(lookup_df, "_block"),
            [*on, "_block"],
            how,
        )
    lookup_cols = (
        [name for name in lookup_df.columns if name not in on]
        if how in ("left", "inner")
        else []
    )
    return joined_df.select(columns([*facts_df.columns, *lookup_cols]))


def join_many_to_many(
    base_df: DataFrame,
    detail_dfs: Sequence[DataFrame],
    on: Sequence[str],
    how: Literal["left", "inner"] = "inner",
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Join tables that all have duplicate keys, for reports that list every combination. Materializes the inputs.

    Each table's hot keys are salted into blocks, and every combination of blocks becomes a separate join key. The task
    count scales with the total output size across all keys, so each task produces about ``rows_per_block`` squared
    rows, whether they come from one large key or many medium-sized ones.
    """
    spark = base_df.sparkSession
    input_dfs = [base_df, *(filter_not_null(detail_df, on) for detail_df in detail_dfs)]
    # A row ID lets salting spread even duplicate rows across blocks.
    numbered_dfs = [
        table.withColumn("_row", monotonically_increasing_id()) for table in input_dfs
    ]
    tables = run_concurrently(
        spark, [partial(materialize, table) for table in numbered_dfs]
    )

    count_cols = [f"_rows_{i}" for i in range(len(tables))]
    counts_df = _count_rows_per_key(tables, on, count_cols)
    combinations = reduce(
        operator.mul,
        (greatest(name, lit(1)) for name in count_cols[1:]),
        col(count_cols[0]) * 1.0,
    )
    result_rows, *max_counts = (
        value or 0
        for value in counts_df.agg(F.sum(combinations), *map(F.max, count_cols)).first()
    )
    num_tasks = cap_task_count(spark, math.ceil(result_rows / rows_per_block**2))

    joined_df, salts = None, {}
    for table, count_col, max_count in zip(tables, count_cols, max_counts, strict=True):
        salt_col = f"_block{count_col}"
        hot_keys = (
            find_hot_keys_from_counts(counts_df, on, col(count_col), rows_per_block)
            if max_count > rows_per_block
            else None
        )
        table = (table if hot_keys is None else hot_keys.scatter(table, salt_col)).drop(
            "_row"
        )
        for prev_salt_col, prev_hot_keys in salts.items():
            table = prev_hot_keys.replicate(table, prev_salt_col)
        if hot_keys is not None:
            salts[salt_col] = hot_keys
        if joined_df is None:
            joined_df = table
        elif hot_keys is None:
            joined_df = _join_with_min_partitions(
                joined_df, table, [*on, *salts], how, num_tasks
            )
        else:
            flagged_df = table.withColumn("_matched", lit(True))
            joined_df = _join_with_min_partitions(
                hot_keys.replicate(joined_df, salt_col),
                flagged_df,
                [*on, *salts],
                how,
                num_tasks,
            )
            # A hot key always has matches, so a replica joined to an empty block must not be kept as an unmatched row.
            joined_df = joined_df.filter(col("_matched") | (col(salt_col) == 0)).drop(
                "_matched"
            )
    return joined_df.drop(*salts)


def join_full(tables: Sequence[DataFrame], on: Sequence[str]) -> DataFrame:
    """Combine aggregated tables with full outer joins. Null keys never match."""
    return reduce(lambda left, right: left.join(right, list(on), "full"), tables)


def compute_ratio_by_key(
    numerator: DataFrame,
    denominator: DataFrame,
    on: Sequence[str],
    value: str,
    missing_numerator: float | None = None,
) -> DataFrame:
    """Divide the ``value`` columns of two tables per key. By default, a key missing from either side yields null."""
    joined_df = join_full(
        [numerator, denominator.select(*columns(on), column(value).alias("_divisor"))],
        on,
    )
    dividend = coalesce(column(value), lit(missing_numerator))
    return joined_df.select(*columns(on), try_divide(dividend, "_divisor").alias(value))


def _count_rows_per_key(
    tables: Sequence[DataFrame], on: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key, with each table's row count in the corresponding column of ``count_cols``."""
    tagged_dfs = (
        table.select(*columns(on), lit(i).alias("_table"))
        for i, table in enumerate(tables)
    )
    count_exprs = (
        count_if(col("_table") == i).alias(name) for i, name in enumerate(count_cols)
    )
    return reduce(DataFrame.union, tagged_dfs).groupBy(columns(on)).agg(*count_exprs)


def _join_with_min_partitions(
    left: DataFrame, right: DataFrame, on: list[str], how: str, min_tasks: int
) -> DataFrame:
    """Join in at least ``min_tasks`` tasks. Spark would broadcast or coalesce small inputs whatever the output size."""
    if min_tasks <= 1:
        return left.join(right, on, how)
    num_partitions = max(min_tasks, get_cluster_parallelism(left.sparkSession))
    return left.repartition(num_partitions, *columns(on)).join(
        right.repartition(num_partitions, *columns(on)).hint("merge"), on, how
    )
