"""Load rate exports into a typed table and partition them by process and shift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gaugehouse.functions.dates import extract_date, parse_local_iso
from gaugehouse.functions.expressions import alias_columns
from gaugehouse.functions.numbers import parse_number
from gaugehouse.functions.schedules import SHIFTS
from gaugehouse.functions.text import strip_whitespace
from gaugehouse.operators.conversion import parse_and_validate
from gaugehouse.operators.filters import filter_sentinel, filter_by_key
from gaugehouse.operators.reshape import with_columns_no_pushdown
from gaugehouse.operators.validation import require_empty
from gaugehouse.sources.csv import MISSING_TOKENS
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource

# Processes included in the rate comparison.
PROCESSES = ("PROCESS_A", "PROCESS_B", "PROCESS_C", "PROCESS_D")

TIME_COLUMNS = ("day_text", "interval_start_local", "interval_end_local")
RATE_COLUMNS = ("predicted_rate", "actual_rate", "planned_rate")
TYPED_COLUMNS = ("day_date", "interval_start", "interval_end", *RATE_COLUMNS)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"

# Sentinel the source system writes for an interval with no planned rate.
MISSING_PLAN_TOKEN = "null"


def parse_export_lines(exports: DataFrame) -> DataFrame:
    """Parse the time and rate columns and add a validation ``status`` to each row.

    Quarantined rows also have the first invalid column in ``bad_column`` and the original strings in ``raw_<name>``.
    """
    parsers = {
        **dict.fromkeys(TIME_COLUMNS, parse_local_iso),
        **dict.fromkeys(RATE_COLUMNS, parse_number),
    }
    typed_columns = {
        "day_date": extract_date("parsed_day_text"),
        "interval_start": "parsed_interval_start_local",
        "interval_end": "parsed_interval_end_local",
        **{name: f"parsed_{name}" for name in RATE_COLUMNS},
    }
    has_parse_error = col("bad_column").isNotNull()
    return parse_and_validate(exports, parsers, MISSING_TOKENS).select(
        *(name for name in exports.columns if name not in parsers),
        *alias_columns(typed_columns),
        *(when(has_parse_error, col(name)).alias(f"raw_{name}") for name in parsers),
        "bad_column",
        when(has_parse_error, QUARANTINED).otherwise(ACCEPTED).alias("status"),
    )


def publish_typed_lines(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    strict: bool = False,
) -> Report:
    """Load the raw rate exports into a typed table, and quarantine rows that fail to parse.

    The report contains the ``lines`` table, written in one pass and partitioned by status (accepted or quarantined).
    If ``strict``, the job fails after publishing when any row was quarantined.
    """
    lines = parse_export_lines(source.table("rate_exports"))
    report = publish_report(
        {"lines": lines}, output, file_format, split_by={"lines": ["status"]}
    )
    if strict:
        quarantined = filter_by_key(report.table("lines"), "status", QUARANTINED)
        require_empty(
            quarantined, f"lines could not be converted; see {report.path('lines')}"
        )
    return report


def filter_shift_lines(
    exports: DataFrame, processes: Sequence[str] = PROCESSES
) -> DataFrame:
    """Filter to ``processes``, trim ``shift`` and drop rows where it is null or empty."""
    lines = exports.filter(col("process_group").isin(list(processes)))
    trimmed = with_columns_no_pushdown(lines, {"shift": strip_whitespace("shift")})
    return trimmed.filter(col("shift") != "").select(exports.columns)


def publish_split(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish day and night shift rows that have a planned rate, partitioned by process and shift.

    The report contains the ``lines`` table. There are few output partitions, so each task writes to all of them
    without a shuffle.
    """
    planned_lines = filter_sentinel(
        source.table("rate_exports"), ["planned_rate"], MISSING_PLAN_TOKEN
    )
    lines = filter_shift_lines(planned_lines).filter(col("shift").isin(list(SHIFTS)))
    return publish_report(
        {"lines": lines},
        output,
        file_format,
        split_by={"lines": ["process_group", "shift"]},
    )
