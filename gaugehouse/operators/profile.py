"""Column-level data profiling. Each profile scans the table once and returns one row per ``column_name``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    sqrt,
    stack,
    struct,
    try_divide,
    unix_date,
    when,
)

from gaugehouse.functions.dates import extract_date
from gaugehouse.functions.expressions import column
from gaugehouse.functions.metrics import total
from gaugehouse.operators.columns import date_columns, numeric_columns, text_columns
from gaugehouse.operators.quantiles import FREQUENCY, VALUE, Distribution
from gaugehouse.operators.reshape import stack_rows, union_by_name
from gaugehouse.session import run_concurrently
from gaugehouse.sources.schemas import SchemaError
from gaugehouse.sources.tables import create_inline_table

_POSITION = "position"

# Maps each numeric summary statistic to its column name in the date summary.
_DATE_STATS = {
    "min_value": "min_date",
    "q1": "q1_date",
    "median": "median_date",
    "mean": "mean_date",
    "q3": "q3_date",
    "max_value": "max_date",
}


def table_shape(df: DataFrame) -> DataFrame:
    """Return ``position, column_type, non_null`` per column, plus the table's ``row_count`` and ``cell_count``.

    Only counts are shuffled.
    """
    non_null_counts = array(*(count(column(name)) for name in df.columns))
    rows = [
        {
            "column_name": lit(field.name),
            _POSITION: lit(index + 1),
            "column_type": lit(field.dataType.simpleString()),
            "row_count": col("rows"),
            "cell_count": col("rows") * len(df.columns),
            "non_null": col("present")[index],
        }
        for index, field in enumerate(df.schema)
    ]
    return stack_rows(
        df.agg(count("*").alias("rows"), non_null_counts.alias("present")), [], rows
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return ``table_shape`` plus each column's exact ``distinct_values`` count, treating null as a value."""
    # Unpivot into one slot column per data type, so values are compared without casting them to strings.
    dtypes = list(dict.fromkeys(field.dataType for field in df.schema))
    slot_names = [f"slot_{index}" for index in range(len(dtypes))]
    stack_args = []
    for position, field in enumerate(df.schema, 1):
        stack_args += [lit(position), column(field.name).isNotNull()]
        stack_args += [
            column(field.name) if dtype == field.dataType else lit(None).cast(dtype)
            for dtype in dtypes
        ]
    stats_df = (
        df.select(
            stack(lit(len(df.columns)), *stack_args).alias(
                _POSITION, "present", *slot_names
            )
        )
        .groupBy(_POSITION, "present", *slot_names)
        .count()
        .groupBy(_POSITION)
        .agg(
            F.sum("count").alias("row_count"),
            (F.sum("count") * len(df.columns)).alias("cell_count"),
            total(when(col("present"), col("count"))).alias("non_null"),
            count("*").alias("distinct_values"),
        )
    )
    fields = [
        (field.name, position, field.dataType.simpleString())
        for position, field in enumerate(df.schema, 1)
    ]
    schema_df = create_inline_table(
        df.sparkSession,
        fields,
        f"column_name string, {_POSITION} int, column_type string",
    )
    return (
        schema_df.join(stats_df, _POSITION, "left")
        .fillna(0)
        .select(*schema_df.columns, *stats_df.columns[1:])
    )


def describe_numeric(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n, mean, std, min_value, q1, median, q3, max_value`` per numeric column.

    Quartiles are exact, and ``std`` is the sample standard deviation.
    """
    names = numeric_columns(df) if names is None else names
    distribution = Distribution.of(
        _cells(df, [column(name).cast("double") for name in names]), "cell", [_POSITION]
    )
    summary = distribution.summary()
    sum_of_squares = F.sum(col(FREQUENCY) * (col(VALUE) - col("mean")) ** 2)
    stats_df = (
        distribution.beside(summary)
        .groupBy(summary.columns)
        .agg(sqrt(try_divide(sum_of_squares, col("n") - 1)).alias("std"))
        .select(
            _POSITION,
            "n",
            "mean",
            "std",
            "min_value",
            "q1",
            "median",
            "q3",
            "max_value",
        )
    )
    return _attach_column_names(stats_df, names).fillna(0, ["n"])


def describe_text(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n, distinct_values, top_value, top_count`` per text column, ignoring nulls.

    Ties for ``top_value`` resolve to the smallest value.
    """
    names = text_columns(df) if names is None else names
    grouped = (
        _cells(df, [column(name) for name in names])
        .filter(col("cell").isNotNull())
        .groupBy(_POSITION, "cell")
    )
    stats_df = (
        grouped.count()
        .groupBy(_POSITION)
        .agg(
            F.sum("count").alias("n"),
            count("*").alias("distinct_values"),
            F.min(struct(-col("count"), "cell"))["cell"].alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )
    return _attach_column_names(stats_df, names).fillna(0, ["n", "distinct_values"])


def summarize_dates(df: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Compute ``n, missing`` and the min, quartiles, mean and max per date column, rounded down to whole dates."""
    names = date_columns(df) if names is None else names
    epoch_days = _cells(df, [unix_date(extract_date(name)) for name in names])
    date_cols = [
        date_from_unix_date(floor(stat).cast("int")).alias(name)
        for stat, name in _DATE_STATS.items()
    ]
    stats_df = (
        Distribution.of(epoch_days, "cell", [_POSITION])
        .summary()
        .select(_POSITION, "n", "missing", *date_cols)
    )
    return _attach_column_names(stats_df, names).fillna(0, ["n", "missing"])


def describe_all(df: DataFrame) -> DataFrame:
    """Union the text, numeric and date profiles. Statistics that do not apply to a column are null."""
    targets = {
        describe_text: text_columns(df),
        describe_numeric: numeric_columns(df),
        summarize_dates: date_columns(df),
    }
    profile_jobs = [
        partial(profiler, df, names) for profiler, names in targets.items() if names
    ]
    return union_by_name(run_concurrently(df.sparkSession, profile_jobs))


def _cells(df: DataFrame, values: Sequence[Column]) -> DataFrame:
    """Unpivot to one row per ``cell``, keyed by column position, which is cheaper to group and shuffle than a name."""
    if not values:
        raise SchemaError("the table has no column of the kind to describe")
    stack_args = [
        arg
        for position, value in enumerate(values, 1)
        for arg in (lit(position), value)
    ]
    return df.select(stack(lit(len(values)), *stack_args).alias(_POSITION, "cell"))


def _attach_column_names(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace column positions with names, including a row for each empty column that has no statistics."""
    names_df = create_inline_table(
        stats_df.sparkSession,
        list(enumerate(names, 1)),
        f"{_POSITION} int, column_name string",
    )
    return names_df.join(stats_df, _POSITION, "left").drop(_POSITION)
