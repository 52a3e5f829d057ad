"""Expressions for dates, timezone-naive timestamps and calendar labels.

All are independent of the session time zone. Times of day avoid ``date_format`` because it converts through the
session time zone and shifts times that fall in the daylight saving time (DST) gap.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    call_function,
    coalesce,
    concat,
    date_add,
    date_sub,
    expr,
    floor,
    from_json,
    get,
    hour,
    lit,
    lpad,
    minute,
    quarter,
    regexp_replace,
    replace,
    second,
    struct,
    to_json,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
    weekofyear,
    when,
)

from gaugehouse.functions.expressions import ColumnOrName, column

Grain = Literal["day", "week", "iso_week", "month", "quarter", "year"]

MONTH_NAMES = tuple(
    "January February March April May June July August September October November December".split()
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

ISO_DATE_TIME = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z?\z"
)
YEAR_FIRST_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_FIRST_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(moment: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal, using midnight for a date. Comparisons with it allow predicate pushdown."""
    return lit(moment.isoformat()).cast("timestamp_ntz")


def parse_local_iso(text: ColumnOrName) -> Column:
    """Parse an ISO datetime as ``timestamp_ntz``, ignoring a trailing ``Z``; null if malformed or invalid."""
    text = column(text)
    return when(text.rlike(ISO_DATE_TIME), text.try_cast("timestamp_ntz"))


def parse_timestamp(text: ColumnOrName, patterns: Sequence[str]) -> Column:
    """Parse a ``timestamp_ntz`` using the first matching Spark datetime pattern; null if none matches.

    Uses the JSON parser, the only one in Spark that neither applies a time zone nor fails on malformed input.
    """
    json_col = to_json(struct(column(text).alias("moment")))
    attempts = [
        from_json(json_col, "moment timestamp_ntz", {"timestampNTZFormat": pattern})
        for pattern in patterns
    ]
    return coalesce(*(attempt["moment"] for attempt in attempts))


def parse_date(text: ColumnOrName) -> Column:
    """Parse a ``YYYY-MM-DD`` or ``M/D/YYYY`` date; null if malformed or invalid."""
    text = column(text)
    reordered = regexp_replace(text, MONTH_FIRST_DATE, "$3-$1-$2")
    return (
        when(text.rlike(YEAR_FIRST_DATE), text)
        .when(text.rlike(MONTH_FIRST_DATE), reordered)
        .try_cast("date")
    )


def date_from_parts(
    year: ColumnOrName, full_month_name: ColumnOrName, day: ColumnOrName
) -> Column:
    """Build a date from a year, an English month name and a day of the month; null if the date is invalid."""
    month = array_position(lit(list(MONTH_NAMES)), column(full_month_name))
    zero = lit(0)
    return try_make_timestamp_ntz(
        column(year), month, column(day), zero, zero, zero
    ).cast("date")


def extract_date(moment: ColumnOrName) -> Column:
    """Extract the date from a timezone-naive timestamp."""
    return column(moment).cast("date")


def minute_of_day(moment: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return hour(column(moment)) * 60 + minute(column(moment))


def to_epoch_seconds(moment: ColumnOrName) -> Column:
    """Convert a timezone-naive timestamp to seconds since 1970-01-01T00:00:00, rounded down."""
    epoch_days = unix_date(extract_date(moment)).cast("bigint")
    return epoch_days * 86_400 + minute_of_day(moment) * 60 + second(column(moment))


def to_epoch_micros(moment: ColumnOrName) -> Column:
    """Convert a timezone-naive timestamp to microseconds since 1970-01-01T00:00:00."""
    return call_function(
        "div",
        column(moment) - timestamp_ntz_literal(EPOCH),
        expr("INTERVAL 1 MICROSECOND"),
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz`` in UTC."""
    return timestamp_ntz_literal(EPOCH) + expr("INTERVAL 1 SECOND") * column(seconds)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed minutes, truncated toward zero; negative if ``end`` precedes ``start``."""
    return call_function("div", column(end) - column(start), expr("INTERVAL 1 MINUTE"))


def years_since(moment: ColumnOrName, year: ColumnOrName) -> Column:
    """Subtract ``year`` from the calendar year of ``moment``. The result may be negative."""
    return F.year(column(moment)) - column(year)


def week_start(moment: ColumnOrName) -> Column:
    """Return the Monday of the ISO week."""
    return date_sub(extract_date(moment), weekday(extract_date(moment)))


def iso_year(moment: ColumnOrName) -> Column:
    """Return the ISO week-numbering year, which is the year of the week's Thursday."""
    return F.year(date_add(week_start(moment), 3))


def iso_week_key(moment: ColumnOrName) -> Column:
    """Return the ISO year and week as a sortable integer, e.g. 202507."""
    return iso_year(moment) * 100 + weekofyear(column(moment))


def week_and_year(moment: ColumnOrName) -> list[Column]:
    """Return the ``week_number`` (ISO) and ``year`` (calendar) columns used in daily reports."""
    return [
        weekofyear(column(moment)).alias("week_number"),
        F.year(column(moment)).alias("year"),
    ]


def weekday_number(moment: ColumnOrName) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return weekday(column(moment)) + 1


def calendar_name(
    number: ColumnOrName, names: Sequence[str], short: bool = False
) -> Column:
    """Look up a 1-based index in ``MONTH_NAMES`` or ``WEEKDAY_NAMES``, abbreviating to three letters if ``short``."""
    return get(lit([name[:3] if short else name for name in names]), column(number) - 1)


def month_name(moment: ColumnOrName, short: bool = False) -> Column:
    """Return the month name, e.g. ``January``, or ``Jan`` if ``short``."""
    return calendar_name(F.month(column(moment)), MONTH_NAMES, short)


def weekday_name(moment: ColumnOrName, short: bool = False) -> Column:
    """Return the weekday name, e.g. ``Monday``, or ``Mon`` if ``short``."""
    return calendar_name(weekday_number(moment), WEEKDAY_NAMES, short)


def quarter_name(moment: ColumnOrName) -> Column:
    """Return the quarter label, ``Q1`` to ``Q4``."""
    return concat(lit("Q"), quarter(column(moment)).cast("string"))


def period_label(moment: ColumnOrName, grain: Grain) -> Column:
    """Format a date at the given grain: ``2025-02-14``, ``2025-W07``, ``2025-02``, ``2025-Q1`` or ``2025``.

    ``week`` pairs the ISO week with the calendar year, so 2021-01-01 is ``2021-W53``; ``iso_week`` gives ``2020-W53``.
    """
    day = extract_date(moment)
    year = (iso_year(day) if grain == "iso_week" else F.year(day)).cast("string")
    match grain:
        case "day":
            return day.cast("string")
        case "week" | "iso_week":
            return concat(year, lit("-W"), _pad_two_digits(weekofyear(day)))
        case "month":
            return concat(year, lit("-"), _pad_two_digits(F.month(day)))
        case "quarter":
            return concat(year, lit("-"), quarter_name(day))
        case "year":
            return year
    raise ValueError(f"unknown calendar grain {grain!r}")


def date_text(moment: ColumnOrName) -> Column:
    """Format a date as ``yyyy/MM/dd``."""
    return replace(extract_date(moment).cast("string"), lit("-"), lit("/"))


def format_time_of_day(minutes: ColumnOrName, suffix: str = "") -> Column:
    """Format minutes since midnight as ``HH:mm``, followed by ``suffix``."""
    minutes = column(minutes)
    return concat(
        _pad_two_digits(floor(minutes / 60)),
        lit(":"),
        _pad_two_digits(minutes % 60),
        lit(suffix),
    )


def time_text(moment: ColumnOrName, seconds: bool = False) -> Column:
    """Format the time of day as ``HH:mm``, or ``HH:mm:ss`` if ``seconds`` is true."""
    text = format_time_of_day(minute_of_day(moment))
    return (
        concat(text, lit(":"), _pad_two_digits(second(column(moment))))
        if seconds
        else text
    )


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
