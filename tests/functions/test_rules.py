from pyspark.sql.functions import col, lit

from gaugehouse.functions import metrics
from gaugehouse.functions.expressions import is_not_in, lookup
from gaugehouse.functions.schedules import (
    PERIODS,
    SHIFTS,
    assign_band,
    assign_schedule_group,
)
from gaugehouse.sources.tables import create_inline_table
from tests.support import evaluate


def evaluate_bands(spark, times, bands):
    minutes = [int(time[:2]) * 60 + int(time[3:]) for time in times]
    return dict(
        zip(
            times, evaluate(spark, assign_band("x", bands), minutes, "int"), strict=True
        )
    )


def test_periods_include_start_and_exclude_end(spark):
    daytime = {
        "07:59": None,
        "08:00": "P1",
        "10:34": "P1",
        "10:35": None,
        "18:34": "P3",
        "18:35": "P4",
        "20:05": None,
    }
    night = {
        "20:30": "P5",
        "00:00": "P5",
        "01:49": "P5",
        "01:50": None,
        "02:15": "P6",
        "05:04": "P6",
        "05:05": None,
    }
    assert evaluate_bands(spark, [*daytime, *night], PERIODS) == daytime | night


def test_night_shift_spans_midnight(spark):
    expected = {
        "04:59": "Night",
        "05:00": None,
        "08:00": "Day",
        "18:29": "Day",
        "18:30": None,
        "19:00": "Night",
    }
    assert evaluate_bands(spark, expected, SHIFTS) == expected


def test_schedule_groups_require_three_letter_day_names(spark):
    groups = evaluate(
        spark, assign_schedule_group("x"), [" sun ", "WED", "Sat", "Monday", "", None]
    )
    assert groups == [
        "Front End",
        "Midweek",
        "Back End",
        "unknown",
        "unknown",
        "unknown",
    ]


def test_basis_points_handles_nulls_and_non_positive_volume(spark):
    cases = create_inline_table(
        spark,
        [(2, 400), (2, 0), (2, -1), (2, None), (None, 400)],
        "hours double, volume double",
    )
    assert [
        row[0]
        for row in cases.select(metrics.basis_points("hours", "volume")).collect()
    ] == [50, 0, 0, 0, None]


def test_alignment_bounds_are_inclusive_and_null_is_not_aligned(spark):
    statuses = evaluate(
        spark, metrics.alignment_status("x"), [5.0, -5.0, 5.004, None], "double"
    )
    assert statuses == ["Aligned", "Aligned", "Not Aligned", "Not Aligned"]


def test_percent_variance_is_null_for_zero_baseline(spark):
    assert evaluate(
        spark, metrics.percent_variance(lit(3), "x"), [2, 0, None], "int"
    ) == [50.0, None, None]


def test_body_mass_index_is_exact_at_25(spark):
    people = create_inline_table(
        spark, [(49.0, 140), (72.25, 170), (70.0, 0)], "weight double, height bigint"
    )
    assert [
        row[0]
        for row in people.select(metrics.body_mass_index("weight", "height")).collect()
    ] == [25, 25, None]


def test_binary_flag_and_is_not_in_handle_nulls(spark):
    assert evaluate(spark, metrics.binary_flag(col("x") > 1), [1, 2, None], "int") == [
        0,
        1,
        0,
    ]
    assert evaluate(
        spark, metrics.binary_flag(col("x") > 1, when_missing=1), [None], "int"
    ) == [1]
    assert evaluate(spark, is_not_in("x", ["a"]), ["a", "b", None]) == [
        False,
        True,
        True,
    ]


def test_lookup_falls_back_to_default(spark):
    assert evaluate(spark, lookup("x", {"a": 1}), ["a", "A", None]) == [1, None, None]
    assert evaluate(spark, lookup("x", {}, default=col("x")), ["a", None]) == [
        "a",
        None,
    ]
