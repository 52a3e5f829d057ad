"""Load exports whose timestamp format (layout) varies between files.

``02/04/2025`` is ambiguous on its own, but each file uses a single layout. The layout is therefore inferred per file,
never per row, by choosing the one that parses the most rows.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_remove,
    col,
    count,
    get,
    isnull,
    left,
    lit,
    nullif,
    size,
    when,
)

from gaugehouse.functions.dates import ISO_DATE_TIME, parse_local_iso, parse_timestamp
from gaugehouse.functions.expressions import first_match
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.joins import salted_join
from gaugehouse.operators.skew import ROWS_PER_TASK, find_hot_keys_from_counts
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import stage

# Parses a string column as a wall-clock timestamp, returning null on failure.
Layout = Callable[[Column], Column]

PARSED = "parsed"
MISSING = "missing"
UNREADABLE = "unreadable"


def make_layout_parser(regex: str, pattern: str) -> Layout:
    """Build a parser for valid timestamps in Spark's datetime ``pattern`` that also fully match ``regex``."""
    return lambda text: when(
        text.rlike(rf"\A{regex}\z"), parse_timestamp(text, [pattern])
    )


def iso_seconds(text: Column) -> Column:
    """Parse ISO timestamps, truncating fractional seconds."""
    return when(text.rlike(ISO_DATE_TIME), parse_local_iso(left(text, lit(19))))


_ZERO_PADDED_TIMESTAMP_REGEX = r"\d\d/\d\d/\d{4} \d\d:\d\d:\d\d"

# Candidate layouts in priority order. If several parse the same number of rows in a file, the first is used.
LAYOUTS: Mapping[str, Layout] = {
    "iso": iso_seconds,
    "month_first_12h": make_layout_parser(
        r"[1-9]\d?/[1-9]\d?/\d{4} [1-9]\d?:\d\d:\d\d [AP]M", "M/d/yyyy h:mm:ss a"
    ),
    "month_first": make_layout_parser(
        _ZERO_PADDED_TIMESTAMP_REGEX, "MM/dd/yyyy HH:mm:ss"
    ),
    "day_first": make_layout_parser(
        _ZERO_PADDED_TIMESTAMP_REGEX, "dd/MM/yyyy HH:mm:ss"
    ),
}


def parse_by_file(
    exports: DataFrame,
    time_column: str = "interval_start_local",
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> dict[str, DataFrame]:
    """Parse timestamps, returning ``lines`` with ``parsed_time`` and ``status``, and ``files`` with counts by status.

    Both include the file's ``layout`` (null if no row parses) and an ``ambiguous`` flag, set when another layout
    parses the same number of rows. The input is scanned and parsed only once.
    """
    lines = exports.select(
        "line_id", "export_file", nullif(time_column, lit("")).alias("raw_text")
    )
    candidate_timestamps = array(
        *(parser(col("raw_text")) for parser in layouts.values())
    )
    lines = stage(lines.withColumn("readings", candidate_timestamps), "time-readings")

    parse_counts = array(
        *(count(col("readings")[index]) for index in range(len(layouts)))
    )
    file_counts = summarize(
        lines,
        ["export_file"],
        {"lines": count("*"), "present": count("raw_text"), "votes": parse_counts},
    )
    max_parsed = array_max("votes")
    layout_index = when(max_parsed > 0, array_position("votes", max_parsed) - 1).cast(
        "int"
    )
    files = file_counts.select(
        "export_file",
        layout_index.alias("choice"),
        get(lit(list(layouts)), layout_index).alias("layout"),
        (
            (max_parsed > 0)
            & (size(array_remove("votes", max_parsed)) < len(layouts) - 1)
        ).alias("ambiguous"),
        "lines",
        max_parsed.alias(PARSED),
        (col("lines") - col("present")).alias(MISSING),
        (col("present") - max_parsed).alias(UNREADABLE),
    )
    files = stage(files, "file-layouts")

    hot_keys = find_hot_keys_from_counts(
        files, ["export_file"], col("lines"), ROWS_PER_TASK
    )
    joined = salted_join(lines, files, ["export_file"], hot_keys)
    parsed_lines = joined.withColumn("parsed_time", get("readings", "choice"))
    status = first_match(
        [(isnull("raw_text"), MISSING), (isnull("parsed_time"), UNREADABLE)], PARSED
    )
    output_columns = [
        "line_id",
        "export_file",
        "raw_text",
        "layout",
        "ambiguous",
        "parsed_time",
        status.alias("status"),
    ]
    return {"lines": parsed_lines.select(output_columns), "files": files.drop("choice")}


def publish_timed_lines(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    layouts: Mapping[str, Layout] = LAYOUTS,
) -> Report:
    """Load rate exports, inferring each file's timestamp layout, and quarantine rows that fail to parse.

    The report contains ``lines``, partitioned by status, and ``files``, with the inference result for each file.
    """
    exports = source.table(
        "rate_exports", ["line_id", "export_file", "interval_start_local"]
    )
    return publish_report(
        parse_by_file(exports, layouts=layouts),
        output,
        file_format,
        split_by={"lines": ["status"]},
    )
