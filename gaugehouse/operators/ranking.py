"""Sort keys, top-k selection and deduplication by key, all without a full table sort."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    lit,
    nullif,
    spark_partition_id,
    struct,
)

from gaugehouse.functions.expressions import ColumnOrName, column, columns

# Column names sort ascending with nulls last. Column expressions, such as those from ``descending``, are used as is.
SortOrder = Sequence[ColumnOrName]

_MERGE_BUCKETS = 256


def descending(source: ColumnOrName) -> Column:
    """Return a descending sort key with nulls last."""
    return column(source).desc_nulls_last()


def by_levels(source: ColumnOrName, levels: Sequence[str]) -> Column:
    """Return a sort key that follows the order of ``levels``, such as month names, with unlisted values last."""
    return nullif(
        array_position(lit(list(levels)), column(source)), lit(0)
    ).asc_nulls_last()


def sort_keys(order_by: SortOrder) -> list[Column]:
    """Convert a sort order to Spark sort expressions."""
    return [
        key if isinstance(key, Column) else column(key).asc_nulls_last()
        for key in order_by
    ]


def sort_summary(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Sort an aggregate with a fixed, small number of rows, such as one per weekday, into a single partition."""
    return df.coalesce(1).sortWithinPartitions(sort_keys(order_by))


def top_k(
    df: DataFrame, k: int, order_by: SortOrder, position: str | None = None
) -> DataFrame:
    """Return the top ``k`` rows, with a 1-based row number in ``position`` if given. Each task keeps only k rows."""
    keys = sort_keys(order_by)
    top_df = df.orderBy(keys).limit(k)
    if position is None:
        return top_df
    return top_df.select(F.row_number().over(Window.orderBy(keys)).alias(position), "*")


def top_k_per_group(
    df: DataFrame, by: Sequence[str], k: int, order_by: SortOrder
) -> DataFrame:
    """Return the top ``k`` rows of each group.

    For k up to ``spark.sql.optimizer.windowGroupLimitThreshold``, Spark already keeps just k rows per group in each
    map task. These are merged in two stages, so a group that appears in every file does not overload a single task.
    """

    def keep_top_k(input_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(columns(keys)).orderBy(sort_keys(order_by))
        )
        return (
            input_df.withColumn("_place", row_number)
            .filter(col("_place") <= k)
            .drop("_place")
        )

    candidates = keep_top_k(
        df.withColumn("_way", spark_partition_id() % _MERGE_BUCKETS), [*by, "_way"]
    )
    return keep_top_k(candidates.drop("_way"), by)


def skip_rows(df: DataFrame, n: int, row_key: str, by: Sequence[str] = ()) -> DataFrame:
    """Drop the ``n`` rows with the lowest ``row_key``, globally or per group. ``row_key`` must be unique.

    Rows are removed with an anti join on ``row_key``, so large groups do not cause skew.
    """
    keys_df = df.select(columns([*by, row_key]))
    skipped_df = (
        top_k_per_group(keys_df, by, n, [row_key])
        if by
        else top_k(keys_df, n, [row_key])
    )
    return df.join(skipped_df.select(column(row_key)), row_key, "anti").select(
        columns(df.columns)
    )


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Keep the row with the highest ``precedence`` values for each key, ranking nulls lowest.

    The remaining columns break ties, so the result does not depend on partitioning. Uses an aggregate instead of a
    window so that each task shuffles only one candidate per key.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in precedence
    ]
    deduped_df = df.groupBy(columns(keys)).agg(
        F.max(struct(columns([*precedence, *other_cols]))).alias("_winner")
    )
    return deduped_df.select(*columns(keys), "_winner.*").select(columns(df.columns))
