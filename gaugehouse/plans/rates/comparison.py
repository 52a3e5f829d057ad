"""Predicted, actual and planned rates by process, crew, shift and time of day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, lit

from gaugehouse.functions.dates import (
    format_time_of_day,
    minute_of_day,
    parse_local_iso,
)
from gaugehouse.functions.numbers import (
    exact_quotient,
    exact_sum_to_decimal,
    parse_exact,
    sum_exact,
)
from gaugehouse.functions.schedules import assign_schedule_group
from gaugehouse.functions.text import concat_text
from gaugehouse.operators.aggregates import compute_rounded_means, summarize
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.reshape import melt, with_columns_no_pushdown
from gaugehouse.plans.rates.exports import PROCESSES, RATE_COLUMNS, filter_shift_lines
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import materialize

REQUIRED_COLUMNS = (
    "process_group",
    "dow",
    "shift",
    "interval_start_local",
    "interval_end_local",
    *RATE_COLUMNS,
)
DECIMAL_PLACES = 3

# Display suffix for wall-clock times in reports; no time zone conversion is applied.
TIME_SUFFIX = " GMT"


def compute_interval_means(
    exports: DataFrame, processes: Sequence[str] = PROCESSES
) -> DataFrame:
    """Compute the three mean rates as exact decimals by process, schedule group, shift and time-of-day interval.

    Rows with an unparseable timestamp are dropped. An unparseable rate is excluded only from that rate's mean.
    """
    lines = filter_shift_lines(exports, processes).withColumns(
        {
            "start": parse_local_iso("interval_start_local"),
            "end": parse_local_iso("interval_end_local"),
        }
    )
    key_exprs = {
        "schedule_group": assign_schedule_group("dow"),
        "interval_start": minute_of_day("start"),
        "interval_end": minute_of_day("end"),
    }
    time_columns = ["interval_start", "interval_end"]
    valid_lines = filter_not_null(
        with_columns_no_pushdown(lines, key_exprs), time_columns
    )
    keys = ["process_group", "schedule_group", "shift", *time_columns]
    aggs = {name: sum_exact(name) for name in RATE_COLUMNS} | {
        f"{name}_count": count(name) for name in RATE_COLUMNS
    }
    sums = summarize(
        with_columns_no_pushdown(
            valid_lines, {name: parse_exact(name) for name in RATE_COLUMNS}
        ),
        keys,
        aggs,
    )
    means = sums.withColumns(
        {name: exact_sum_to_decimal(name) for name in RATE_COLUMNS}
    ).select(
        *keys,
        *(
            exact_quotient(col(name), col(f"{name}_count"), DECIMAL_PLACES).alias(name)
            for name in RATE_COLUMNS
        ),
    )
    return means.withColumns(
        {name: format_time_of_day(name, TIME_SUFFIX) for name in time_columns}
    )


def build_interval_summary(means: DataFrame) -> DataFrame:
    """Cast the rate columns from ``compute_interval_means`` to double."""
    return means.withColumns({name: col(name).cast("double") for name in RATE_COLUMNS})


def compute_daily_curves(means: DataFrame) -> DataFrame:
    """Return unweighted means of ``compute_interval_means`` output by process and time of day, in long format."""
    keys = ["process_group", "interval_start"]
    return melt(
        build_interval_summary(
            compute_rounded_means(means, keys, RATE_COLUMNS, DECIMAL_PLACES)
        ),
        keys,
        RATE_COLUMNS,
        "rate_type",
        "rate",
    )


def compute_prediction_deviation(means: DataFrame) -> DataFrame:
    """Compute mean rates and the percentage deviation of predicted from actual, per process and shift pattern."""
    labelled_means = means.withColumn(
        "shift_view", concat_text("schedule_group", "shift", separator=" ")
    )
    rates = compute_rounded_means(
        labelled_means, ["process_group", "shift_view"], RATE_COLUMNS, DECIMAL_PLACES
    )
    deviation_pct = exact_quotient(
        (col("predicted_rate") - col("actual_rate")) * 100, col("actual_rate"), 2
    )
    return build_interval_summary(
        rates.withColumn(
            "deviation_text", concat(deviation_pct.cast("string"), lit("%"))
        )
    )


def publish_rate_comparison(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish predicted, actual and planned work rates by process, crew, shift and time of day.

    The report contains the per-interval ``summary``, intraday ``curves`` and prediction ``deviation`` tables.
    """
    means = materialize(
        compute_interval_means(source.table("rate_exports", REQUIRED_COLUMNS))
    )
    tables = {
        "summary": build_interval_summary(means),
        "curves": compute_daily_curves(means),
        "deviation": compute_prediction_deviation(means),
    }
    return publish_report(tables, output, file_format)
