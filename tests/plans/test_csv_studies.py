"""Tests for the volume, health, pairing and header jobs, using small synthetic CSV inputs."""

from datetime import datetime

import pytest

from gaugehouse.plans.exports import headers, inference
from gaugehouse.plans.facilities import pairing
from gaugehouse.plans.health import demographics, examinations
from gaugehouse.plans.volumes import periods
from gaugehouse.plans.volumes.counts import UNITS_PROCESSED
from gaugehouse.sources.csv import CsvSource
from gaugehouse.sources.reports import write_table
from gaugehouse.sources.schemas import SchemaError
from tests.support import make_table, collect_sorted_rows


@pytest.fixture
def as_csv(spark, tmp_path_factory):
    def make_csv_source(table_name, records, reverse_columns=False):
        df = make_table(spark, table_name, records)
        path = str(tmp_path_factory.mktemp("export") / table_name)
        write_table(df.select(df.columns[::-1]) if reverse_columns else df, path, "csv")
        return CsvSource(spark, path)

    return make_csv_source


def units(timestamp, value):
    return {
        "metric_type": UNITS_PROCESSED,
        "metric_date": timestamp,
        "volume_metric": value,
    }


def test_period_totals(as_csv, tmp_path):
    week_one_records = [
        units(datetime(2025, 1, 2), 1e6),
        units(datetime(2025, 12, 30, 8), 250e3),
    ]
    records = [*week_one_records, units(datetime(2026, 1, 5), None)]
    report = periods.publish_period_totals(
        as_csv("fact_volume", [*records, units(None, 5.0)]), str(tmp_path)
    )
    labels = {
        (row.grain, row.period): row.total_label
        for row in report.table("totals").collect()
    }
    assert len(labels) == 14
    assert (
        labels["week", "2025-W01"],
        labels["month_name", "Jan"],
        labels["year", "2026"],
    ) == ("1.2M", "1.0M", "0.0M")
    assert (labels["top_day", "2025-12-30"], labels["quarter", "2025-Q4"]) == (
        "0.2M",
        "0.2M",
    )


def test_month_shares_union_extracts_by_column_name(as_csv, tmp_path):
    current_source = as_csv("fact_volume", [units(datetime(2026, 1, 5), 0.0)])
    prior_year_records = [
        units(datetime(2025, month, 1), 1.0) for month in (1, 2, 2, 2)
    ]
    prior_source = as_csv("fact_volume", prior_year_records, reverse_columns=True)
    report = periods.publish_month_shares([current_source, prior_source], str(tmp_path))
    assert collect_sorted_rows(report.table("month_shares")) == [
        (2025, 1, "January", 1, 4, 25),
        (2025, 2, "February", 3, 4, 75),
        (2026, 1, "January", 0, 0, None),
    ]
    assert collect_sorted_rows(report.table("year_totals")) == [(2025, 4), (2026, 0)]
    assert collect_sorted_rows(report.table("duplicates")) == [(5, 3, 2, 3)]


def test_demographics(as_csv, tmp_path):
    graduate = {
        "person_id": 1,
        "sex": "Male",
        "age": 7_300,
        "education": "Bachelors",
        "salary": ">50K",
        "race": "A",
    }
    unknown_education = {
        "person_id": 2,
        "education": "?",
        "native_country": "Norland",
        "hours_per_week": 3,
    }
    records = [
        graduate,
        graduate,
        unknown_education,
        {**unknown_education, "education": None},
    ]
    report = demographics.publish_demographics(
        as_csv("health_survey", records), str(tmp_path)
    )
    assert collect_sorted_rows(report.table("report")) == [
        ("bachelors_pct", None, 100),
        ("higher_education_rich_pct", None, 100),
        ("lower_education_rich_pct", None, 0),
        ("mean_age_men", None, 20),
        ("min_hours", None, 3),
        ("min_hours_rich_pct", None, 0),
        ("race_count", "A", 1),
        ("top_country", None, None),
        ("top_occupation_india", None, None),
    ]
    assert ("education", 2) in collect_sorted_rows(report.table("missing_values"))
    assert collect_sorted_rows(report.table("duplicates")) == [(4, 2, 2, 2)]


def test_health_indicators(as_csv, tmp_path):
    records = [
        {
            "age": 730,
            "height": 140,
            "weight": 49.0,
            "cholesterol": 1,
            "gluc": 3,
            "smoke": 1,
            "cardio": 1,
        },
        {"height": 100, "weight": 26.0},
    ]
    report = examinations.publish_indicators(
        as_csv("health_survey", records), str(tmp_path)
    )
    indicators_df = report.table("examinations").select(
        "bmi", "overweight", "years_old", "cholesterol", "gluc"
    )
    assert collect_sorted_rows(indicators_df) == [(25, 0, 2, 0, 1), (26, 1, None, 1, 1)]
    assert collect_sorted_rows(report.table("counts")) == [
        (1, "cholesterol", 0, 1),
        (1, "gluc", 1, 1),
        (1, "smoke", 1, 1),
    ]


def test_health_correlations(as_csv, tmp_path):
    records = [
        {"height": 150 + i, "weight": 90.0 - i, "ap_hi": 120, "ap_lo": 80}
        for i in range(10)
    ]
    records[4]["ap_lo"] = 1_000
    report = examinations.publish_correlations(
        as_csv("health_survey", records), str(tmp_path)
    )
    matrix = {
        row[:2]: row[2:] for row in collect_sorted_rows(report.table("correlations"))
    }
    assert len(matrix) == 91
    assert matrix["weight", "height"] == pytest.approx((7, -1))
    assert matrix["ap_hi", "height"] == (7, None)


def test_pairing_study(as_csv, tmp_path):
    mondays = [datetime(2025, 1, 6), datetime(2025, 1, 13), datetime(2025, 1, 20)]
    performance_records = [
        {"facility_id": "FAC001", "start_time": day, "metric_a_hours": 1.0}
        for day in mondays[:2]
    ]
    events = [
        {"facility_id": "FAC001", "event_start": day, "minutes_affected": 10.0}
        for day in mondays
    ]
    sources = as_csv(
        "fact_performance", [*performance_records, {"start_time": mondays[0]}]
    ), as_csv("fact_buffer_events", events)
    report = pairing.publish_pairing_study(*sources, str(tmp_path))
    totals = collect_sorted_rows(report.table("weekday_totals"))
    assert (totals[0], totals[-1]) == (
        ("Monday", "metric_a_hours", 6, 6, 1),
        ("Monday", "minutes_affected", 60, 6, 1),
    )
    assert collect_sorted_rows(report.table("facilities")) == [
        ("buffer_events", 1),
        ("performance", 2),
    ]
    median_dates_df = report.table("buffer_events_dates").select("n", "median_date")
    assert collect_sorted_rows(median_dates_df) == [(0, None), (3, mondays[1].date())]


def test_header_repair_preserves_column_alignment(spark, tmp_path):
    (tmp_path / "export.csv").write_text(
        "Event_ID,,SHIFT,Units %,,Root/Cause\n1,2,3,4,5,6\n"
    )
    report = headers.publish_repaired(
        spark,
        str(tmp_path / "export.csv"),
        str(tmp_path / "out"),
        list("abcdef"),
        {"units %": "units"},
        drop=["shift"],
    )
    expected_by_name = {
        "event_id": "1",
        "temp_col_1": "2",
        "units": "4",
        "temp_col_2": "5",
        "root/cause": "6",
    }
    assert report.table("by_name").first().asDict() == expected_by_name
    assert report.table("by_position").first().asDict() == dict(
        zip("abcdef", "123456", strict=True)
    )


def test_header_repair_rejects_case_insensitive_duplicate_columns(spark, tmp_path):
    (tmp_path / "export.csv").write_text("ID,id\n1,2\n")
    with pytest.raises(SchemaError, match="collide"):
        headers.repair_by_name(headers.read_with_raw_header(spark, str(tmp_path)))


def test_tables_are_published_with_inferred_schema(spark, tmp_path):
    (tmp_path / "sizes.csv").write_text("size,note\n1,NA\n")
    report = inference.publish_inferred(
        spark, {"sizes": str(tmp_path / "sizes.csv")}, str(tmp_path / "out")
    )
    assert collect_sorted_rows(report.table("sizes")) == [(1, None)]
    inferred_columns = collect_sorted_rows(report.table("inferred_columns"))
    assert inferred_columns == [
        ("sizes", "note", 2, "string", 1),
        ("sizes", "size", 1, "bigint", 0),
    ]
