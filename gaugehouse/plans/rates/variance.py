"""Planned vs. actual performance per reporting period and shift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from gaugehouse.functions.dates import minute_of_day, parse_local_iso
from gaugehouse.functions.metrics import TOLERANCE_PCT, alignment_status
from gaugehouse.functions.numbers import (
    exact_quotient,
    exact_sum_to_decimal,
    parse_exact,
    sum_exact,
)
from gaugehouse.functions.schedules import PERIODS, SHIFTS, TimeBands, assign_band
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.conversion import coerce_numeric
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.ranking import skip_rows, sort_summary, top_k_per_group
from gaugehouse.operators.reshape import with_columns_no_pushdown
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource

# Number of readings at the start of each export that were taken during production line warm-up.
WARM_UP_LINES = 5

READING_COLUMNS = (
    "line_id",
    "export_file",
    "interval_start_local",
    "planned_rate",
    "actual_rate",
)

_RATES = ("planned_rate", "actual_rate")


def labelled_readings(
    exports: DataFrame, warm_up_lines: int = WARM_UP_LINES
) -> DataFrame:
    """Skip each file's warm-up rows and return the rest with timestamp, period, shift and rates (null if invalid)."""
    lines = skip_rows(
        exports.select(*READING_COLUMNS), warm_up_lines, "line_id", by=["export_file"]
    )
    parsed = coerce_numeric(lines, _RATES).withColumn(
        "interval_start", parse_local_iso("interval_start_local")
    )
    return parsed.withColumn("minute", minute_of_day("interval_start")).select(
        "line_id",
        "export_file",
        "interval_start",
        assign_band("minute", PERIODS).alias("period"),
        assign_band("minute", SHIFTS).alias("shift"),
        *_RATES,
    )


def shift_totals(
    exports: DataFrame,
    periods: TimeBands = PERIODS,
    shifts: TimeBands = SHIFTS,
    warm_up_lines: int = WARM_UP_LINES,
) -> DataFrame:
    """Compute the count of valid ``readings`` and the exact sums of their rates, per period and shift.

    ``exports`` must contain complete files. Instead of numbering every row to skip the warm-up, this sums all rows and
    subtracts the few warm-up rows, which is exact in decimal arithmetic. That avoids shuffling a large file or sorting
    it in a single task. Totals from different files can be merged with ``add_totals``.
    """
    lines = exports.select(*READING_COLUMNS)
    warm_up = top_k_per_group(lines, ["export_file"], warm_up_lines, ["line_id"])
    signed_lines = lines.withColumn("adds", lit(True)).union(
        warm_up.withColumn("adds", lit(False))
    )

    parse_exprs = {name: parse_exact(name) for name in _RATES} | {
        "start": parse_local_iso("interval_start_local")
    }
    minute_totals = (
        filter_not_null(with_columns_no_pushdown(signed_lines, parse_exprs), _RATES)
        .groupBy(minute_of_day("start").alias("minute"))
        .agg(
            F.sum(when(col("adds"), 1).otherwise(-1)).alias("readings"),
            sum_exact("planned_rate", negated=~col("adds")).alias("planned_total"),
            sum_exact("actual_rate", negated=~col("adds")).alias("actual_total"),
        )
    )
    labels = {
        "period": assign_band("minute", periods),
        "shift": assign_band("minute", shifts),
    }
    return add_totals(with_columns_no_pushdown(minute_totals, labels))


def add_totals(totals: DataFrame) -> DataFrame:
    """Merge partial aggregates from ``shift_totals`` by period and shift."""
    aggs = {
        "readings": F.sum("readings"),
        **{name: sum_exact(name) for name in ("planned_total", "actual_total")},
    }
    return summarize(totals, ["period", "shift"], aggs, drop_null_keys=True)


def compute_shift_variance(
    totals: DataFrame, tolerance: float = TOLERANCE_PCT
) -> DataFrame:
    """Compute averages, percentage variance and alignment status from ``shift_totals``, sorted by period and shift.

    Each metric is derived from the preceding rounded values so that the table can be verified by hand.
    """
    planned = col("planned_average")
    actual = col("actual_average")
    return (
        totals.filter(col("readings") > 0)
        .withColumns(
            {
                name: exact_sum_to_decimal(name)
                for name in ("planned_total", "actual_total")
            }
        )
        .withColumn(
            "planned_average", exact_quotient(col("planned_total"), col("readings"), 2)
        )
        .withColumn(
            "actual_average", exact_quotient(col("actual_total"), col("readings"), 2)
        )
        .withColumn(
            "variance_pct", exact_quotient((actual - planned) * 100, planned, 2)
        )
        .select(
            "period",
            "shift",
            *(
                col(name).cast("double")
                for name in ("variance_pct", "planned_average", "actual_average")
            ),
            alignment_status("variance_pct", tolerance).alias("status"),
        )
        .transform(sort_summary, ["period", "shift"])
    )


def shift_summary(exports: DataFrame) -> DataFrame:
    """Compare planned and actual rates per period and shift, using the default time bands and a 5% tolerance."""
    return compute_shift_variance(shift_totals(exports))


def publish_shift_variance(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish planned vs. actual work rates per reporting period and shift, with alignment status at a 5% tolerance.

    The report contains the ``summary`` table. Only ``READING_COLUMNS`` are read, so exports may have override columns.
    """
    exports = source.table("rate_exports", READING_COLUMNS)
    return publish_report({"summary": shift_summary(exports)}, output, file_format)
