from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from gaugehouse.operators import columns, conversion, filters
from gaugehouse.sources.schemas import SchemaError
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows, session_settings


@pytest.fixture
def awkward(spark):
    return create_inline_table(
        spark,
        [(1, "4/12/2016 12:00:00 AM", 3.0)],
        "`Units %` int, `a.b` string, `Root/Cause` double",
    )


def test_names_with_dots_and_slashes_are_treated_literally(awkward):
    result = columns.drop_columns(
        columns.lowercase_names(awkward), ["units %"], optional=["absent"]
    )
    assert result.columns == ["a.b", "root/cause"]
    assert columns.numeric_columns(awkward) == ["Units %", "Root/Cause"]


def test_column_names_can_be_swapped(awkward):
    swapped = columns.rename_columns(
        awkward, {"Units %": "a.b", "a.b": "Units %", "unknown": "x"}
    )
    assert swapped.columns == ["a.b", "Units %", "Root/Cause"]


def test_invalid_renames_and_drops_raise_schema_error(awkward):
    with pytest.raises(SchemaError, match="2 names were given for 3 columns"):
        columns.rename_positional(awkward, ["a", "b"])
    with pytest.raises(SchemaError, match="collide: id"):
        columns.lowercase_names(awkward.toDF("ID", "id", "other"))
    with pytest.raises(SchemaError, match="unknown columns: absent"):
        columns.drop_columns(awkward, ["absent"])


def test_blank_names_get_numbered_placeholders():
    assert columns.repair_blank_names(["a", "", "b", " "]) == [
        "a",
        "temp_col_1",
        "b",
        "temp_col_2",
    ]


def test_split_column_preserves_column_position(awkward):
    split = columns.split_column(awkward, "a.b", " ", ["date", "time"])
    assert split.columns == ["Units %", "date", "time", "Root/Cause"]
    assert collect_sorted_rows(split) == [(1, "4/12/2016", "12:00:00", 3.0)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_cast_rejects_invalid_values_regardless_of_ansi_mode(spark, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_inline_table(spark, [(" 7",), ("?",), (None,)], "n string")
        assert collect_sorted_rows(
            conversion.cast_strict(df, {"n": "bigint"}, ["?"])
        ) == [(None,), (None,), (7,)]
        with pytest.raises(PySparkException, match=r"cannot convert n: \?"):
            conversion.cast_strict(df, {"n": "bigint"}).collect()


def test_date_filter_boundaries(spark):
    year_end_timestamps = [
        datetime(2024, 12, 31),
        datetime(2024, 12, 31, 23, 59, 59, 1),
    ]
    timestamps = [*year_end_timestamps, datetime(2025, 1, 1), datetime(2025, 1, 3)]
    events = create_inline_table(
        spark, list(enumerate([*timestamps, None])), "id int, at timestamp_ntz"
    )

    def collect_ids(df):
        return [row[0] for row in collect_sorted_rows(df)]

    assert collect_ids(filters.filter_since(events, "at", date(2024, 12, 31))) == [
        0,
        1,
        2,
        3,
    ]
    assert collect_ids(
        filters.filter_since(events, "at", date(2024, 12, 31), inclusive=False)
    ) == [1, 2, 3]
    assert collect_ids(filters.filter_after_day(events, "at", date(2024, 12, 31))) == [
        2,
        3,
    ]
    assert collect_ids(filters.filter_years(events, "at", 2024)) == [0, 1]
    assert collect_ids(
        filters.filter_lookback(events, "at", 7, datetime(2025, 1, 8))
    ) == [2, 3]
    assert collect_ids(
        filters.filter_days(
            events, "at", [date(2024, 12, 31), date(2025, 1, 2), date(2025, 1, 3)]
        )
    ) == [0, 1, 3]
    assert collect_ids(filters.filter_days(events, "at", [])) == []


def test_sentinel_is_distinct_from_null(spark):
    df = create_inline_table(spark, [("null",), ("NULL",), (None,)], "plan string")
    assert collect_sorted_rows(filters.filter_sentinel(df, ["plan"], "null")) == [
        (None,),
        ("NULL",),
    ]
    subsets = filters.split_by_value(df, "plan", ["null", "other"])
    assert {
        value: collect_sorted_rows(subset) for value, subset in subsets.items()
    } == {"null": [("null",)], "other": []}


def test_filter_days_handles_thousands_of_nonconsecutive_dates(spark):
    events = spark.range(5_000).selectExpr(
        "timestamp_ntz '2020-01-01 12:00:00' + make_dt_interval(id) AS at"
    )
    days = [date(2020, 1, 1) + timedelta(days=2 * step) for step in range(2_000)]
    assert filters.filter_days(events, "at", days).count() == 2_000
