from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit

from gaugehouse.functions import dates
from tests.support import evaluate

# This wall-clock time does not exist in the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30, 59)


def test_parse_local_iso_returns_wall_clock_time(spark):
    valid = ["2025-03-30T02:30:59.000Z", "2025-03-30T02:30:59Z", "2025-03-30 02:30:59"]
    # Synthetic invalid values.
    invalid = [
        "2025-02-30T08:00:00Z",
        "2025-03-30T24:00:00",
        "2025-03-30",
        "2025-03-30T02:30:59+01:00",
        "",
        None,
    ]
    parsed = evaluate(spark, dates.parse_local_iso("x"), [*valid, *invalid])
    assert parsed == [DST_GAP_TIMESTAMP] * 3 + [None] * 6


def test_parse_timestamp_uses_first_matching_pattern(spark):
    timestamp_col = dates.parse_timestamp(
        "x", ["M/d/yyyy h:mm:ss a", "dd.MM.yyyy HH:mm"]
    )
    texts = ["3/30/2025 2:30:59 AM", "12.04.2016 18:05", "soon", None]
    assert evaluate(spark, timestamp_col, texts) == [
        DST_GAP_TIMESTAMP,
        datetime(2016, 4, 12, 18, 5),
        None,
        None,
    ]


def test_parse_date_accepts_year_first_or_month_first(spark):
    texts = [
        "2021-02-03",
        "2/3/2021",
        "02/03/2021",
        "31/12/2020",
        "2021-02-30",
        "2021-2-3",
        "2021",
        "TBD",
        None,
    ]
    assert (
        evaluate(spark, dates.parse_date("x"), texts)
        == [date(2021, 2, 3)] * 3 + [None] * 6
    )


def test_date_from_parts_returns_null_for_invalid_dates(spark):
    date_col = dates.date_from_parts(lit(2023), "x", lit(30))
    assert evaluate(spark, date_col, ["June", "February", "Juin", None]) == [
        date(2023, 6, 30),
        None,
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("grain", "pattern"),
    [
        ("day", "%Y-%m-%d"),
        ("week", "%Y-W%V"),
        ("iso_week", "%G-W%V"),
        ("month", "%Y-%m"),
    ],
)
def test_period_label_matches_strftime_at_year_boundaries(spark, grain, pattern):
    days = [
        date(year, 12, 26) + timedelta(days=offset)
        for year in range(2018, 2027)
        for offset in range(12)
    ]
    assert evaluate(spark, dates.period_label("x", grain), days, "date") == [
        day.strftime(pattern) for day in days
    ]


def test_period_label_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="fortnight"):
        dates.period_label("x", "fortnight")


def test_formatting_and_epoch_round_trip_preserve_dst_gap_timestamp(spark):
    assert evaluate(
        spark, dates.time_text("x", seconds=True), [DST_GAP_TIMESTAMP], "timestamp_ntz"
    ) == ["02:30:59"]
    round_trip = dates.from_epoch_seconds(dates.to_epoch_seconds("x"))
    assert evaluate(spark, round_trip, [DST_GAP_TIMESTAMP, None], "timestamp_ntz") == [
        DST_GAP_TIMESTAMP,
        None,
    ]


def test_epoch_seconds_round_down(spark):
    timestamps = [
        datetime(1970, 1, 1, 0, 0, 1, 900_000),
        datetime(1969, 12, 31, 23, 59, 59, 900_000),
    ]
    assert evaluate(
        spark, dates.to_epoch_seconds("x"), timestamps, "timestamp_ntz"
    ) == [1, -1]


def test_minutes_between_truncates_elapsed_time_toward_zero(spark):
    start = datetime(2025, 3, 30, 1, 59, 59)
    end_times = [start + timedelta(seconds=seconds) for seconds in (2, 119, -119, 7200)]
    minutes = dates.minutes_between(dates.timestamp_ntz_literal(start), "x")
    assert evaluate(spark, minutes, end_times, "timestamp_ntz") == [0, 1, -1, 120]
