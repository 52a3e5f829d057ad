"""Row numbers, running totals and back-fill over a whole table, or over groups of any size.

A plain window processes each window partition in a single task. These operators instead range-partition the table by
sort order into slices, process each slice independently, and carry state between them in a summary of one or two rows
per slice. Slices are materialized because Spark samples the range boundaries and every step must use the same ones.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from gaugehouse.functions.expressions import (
    ColumnOrName,
    column,
    columns,
    alias_columns,
)
from gaugehouse.operators.ranking import SortOrder, sort_keys
from gaugehouse.operators.skew import join_null_safe, salt_hash
from gaugehouse.workspace import materialize

SLICE = "_slice"

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits, below the partition ID.
_ROW_BITS = 33


def ordered_slices(
    df: DataFrame, order_by: SortOrder, slices: int | None = None
) -> DataFrame:
    """Range-partition the rows by ``order_by`` and materialize them, with the partition ID in the ``SLICE`` column.

    Tied rows share a slice. If ``slices`` is omitted, the number of partitions depends on the table size.
    """
    keys = sort_keys(order_by)
    partitioned_df = (
        df.repartitionByRange(*keys)
        if slices is None
        else df.repartitionByRange(slices, *keys)
    )
    return materialize(partitioned_df.withColumn(SLICE, spark_partition_id()))


def number_rows(df: DataFrame, order_by: SortOrder, name: str = "row_num") -> DataFrame:
    """Prepend a column of consecutive row numbers, starting at 1, in the given order. Shuffles the rows once.

    Tied rows get consecutive numbers and are salted so that a large set of ties is split across slices.
    """
    sliced_df = ordered_slices(
        df.withColumn("_tie", salt_hash(df)), [*order_by, "_tie"]
    )
    return number_sliced_rows(sliced_df.drop("_tie"), order_by, name)


def number_sliced_rows(
    sliced_df: DataFrame,
    order_by: SortOrder,
    name: str = "row_num",
    sections: Sequence[str] = (),
) -> DataFrame:
    """Number the output of ``ordered_slices``, or a narrow transformation of it, without shuffling the rows.

    If ``sections`` is given, each section is numbered across all slices before the next one starts. The section
    columns must have a small, fixed set of values.
    """
    keys = [*sections, SLICE]
    counts_df = (
        sliced_df.groupBy(columns(keys)).agg(count("*").alias("_rows")).coalesce(1)
    )
    global_cumsum = F.sum("_rows").over(Window.orderBy(sort_keys(keys)))
    slice_cumsum = F.sum("_rows").over(
        Window.partitionBy(SLICE).orderBy(sort_keys(keys))
    )
    offsets_df = counts_df.select(
        *columns(keys), (global_cumsum - slice_cumsum).alias("_offset")
    )

    local_row_num = monotonically_increasing_id() % (1 << _ROW_BITS) + 1
    indexed_df = sliced_df.sortWithinPartitions(
        sort_keys([*sections, *order_by])
    ).withColumn("_place", local_row_num)
    joined_df = join_null_safe(indexed_df, broadcast(offsets_df), keys)
    return joined_df.select(
        (col("_place") + col("_offset")).alias(name), *columns(sliced_df.columns)
    ).drop(SLICE)


def running_total(
    df: DataFrame,
    value: ColumnOrName,
    order_by: SortOrder,
    name: str,
    by: Sequence[str] = (),
    total_name: str | None = None,
    minima: Mapping[str, Column] | None = None,
    small_groups: bool = False,
    keep_slice: bool = False,
) -> DataFrame:
    """Add the cumulative sum of ``value`` within each group, including the current row and treating nulls as 0.

    ``total_name`` also adds the group total, and ``minima`` adds the running minimum of each expression.
    ``order_by`` should be unique within a group. Set ``small_groups`` if every group is known to fit in one task, for
    example from ``split_by_group_size``. This skips slicing, and rows already partitioned by group are not reshuffled.
    It also allows ties: each tied row gets the aggregates up to and including the last of them.
    Otherwise, ``keep_slice`` adds the ``SLICE`` column so that later windows within a slice need no shuffle.
    """
    amount, minima = coalesce(column(value), lit(0)), minima or {}
    if small_groups:
        window = Window.partitionBy(columns(by)).orderBy(sort_keys(order_by))
        running_window = window.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = (
            {} if total_name is None else {total_name: F.sum(amount).over(full_window)}
        )
        mins = {
            alias: F.min(expression).over(running_window)
            for alias, expression in minima.items()
        }
        return df.select(
            *columns(df.columns),
            *alias_columns({name: F.sum(amount).over(running_window)} | totals | mins),
        )

    sliced_df = ordered_slices(df, [*by, *order_by])
    carry_cols = {alias: f"_least_{i}" for i, alias in enumerate(minima)}

    # Only groups that cross a slice boundary need a carry-over row, so there are at most two per slice.
    group_window = Window.partitionBy(columns(by))
    preceding_window = group_window.orderBy(SLICE).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = (
        sliced_df.groupBy(SLICE, *columns(by))
        .agg(
            F.sum(amount).alias("_sum"),
            *(
                F.min(minima[alias]).alias(carry_col)
                for alias, carry_col in carry_cols.items()
            ),
        )
        .select(
            SLICE,
            *columns(by),
            *(
                F.min(carry_col).over(preceding_window).alias(carry_col)
                for carry_col in carry_cols.values()
            ),
            F.sum("_sum").over(preceding_window).alias("_earlier"),
            F.sum("_sum").over(group_window).alias("_whole"),
            count("*").over(group_window).alias("_slices"),
        )
        .filter(col("_slices") > 1)
    )

    window = Window.partitionBy(SLICE, *columns(by)).orderBy(sort_keys(order_by))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    output_cols = [
        (coalesce("_earlier", lit(0)) + F.sum(amount).over(running_window)).alias(name)
    ]
    if total_name is not None:
        slice_total = F.sum(amount).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        output_cols.append(coalesce("_whole", slice_total).alias(total_name))
    output_cols += [
        least(carry_col, F.min(minima[alias]).over(running_window)).alias(alias)
        for alias, carry_col in carry_cols.items()
    ]
    joined_df = join_null_safe(
        _repartition_by_slice(sliced_df), broadcast(carry_df), [SLICE, *by], "left"
    )
    return joined_df.select(
        *columns(sliced_df.columns if keep_slice else df.columns), *output_cols
    )


def back_fill(df: DataFrame, names: Sequence[str], row_key: str) -> DataFrame:
    """Fill nulls in the named columns with the next non-null value, ordered by the unique ``row_key``.

    Trailing nulls remain null. Rows are scanned in descending order, which takes linear time, whereas a
    forward-looking window frame would take quadratic time.
    """
    sliced_df = ordered_slices(df, [row_key])
    carry_cols = {name: f"_later_{i}" for i, name in enumerate(names)}

    first_non_null = [
        min_by(column(name), when(column(name).isNotNull(), column(row_key))).alias(
            carry_col
        )
        for name, carry_col in carry_cols.items()
    ]
    carry_window = Window.orderBy(desc(SLICE)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry_df = (
        sliced_df.groupBy(SLICE)
        .agg(*first_non_null)
        .coalesce(1)
        .select(
            SLICE,
            *(
                last(carry_col, ignorenulls=True).over(carry_window).alias(carry_col)
                for carry_col in carry_cols.values()
            ),
        )
    )

    descending_window = Window.partitionBy(SLICE).orderBy(column(row_key).desc())
    fill_window = descending_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_cols = {
        name: coalesce(
            last(column(name), ignorenulls=True).over(fill_window), carry_col
        )
        for name, carry_col in carry_cols.items()
    }
    return (
        _repartition_by_slice(sliced_df)
        .join(broadcast(carry_df), SLICE)
        .withColumns(filled_cols)
        .select(columns(df.columns))
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Repartition by slice ID for per-slice windows. Hash partitioning would assign several slices to some tasks."""
    return sliced_df.repartitionById(max(1, sliced_df.rdd.getNumPartitions()), SLICE)
