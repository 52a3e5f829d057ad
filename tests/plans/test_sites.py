from datetime import date, datetime

import pytest

from gaugehouse.plans.sites import review
from gaugehouse.sources.reports import get_current_report
from gaugehouse.sources.schemas import SchemaError
from gaugehouse.sources.tables import Warehouse
from tests.support import make_table, collect_sorted_rows, save_table, save_warehouse


def make_reading(metric, timestamp, value, site="FAC001"):
    return {
        "facility_id": site,
        "metric_type": metric,
        "metric_date": timestamp,
        "volume_metric": value,
    }


def test_conflicting_rates_are_null_in_wide_sheet(spark):
    readings = [
        make_reading("metric_a_rate", datetime(2025, 3, 3), 0.5),
        make_reading("metric_a_rate", datetime(2025, 3, 4), 0.7),
        *[make_reading("metric_a_rate", datetime(2024, 12, 30), 0.9)] * 2,
    ]
    volumes = make_table(spark, "fact_volume", readings)
    weekly_df = review.aggregate_site_weeks(volumes, ["metric_a_rate"])
    sheets = review.build_rate_sheets(volumes, weekly_df)
    assert sheets["wide"].columns == ["site", "202501", "202510"]
    assert collect_sorted_rows(sheets["wide"]) == [("FAC001", "90%", None)]
    assert collect_sorted_rows(sheets["total"]) == [("FAC001", "75%")]
    assert collect_sorted_rows(review.find_rate_conflicts(weekly_df)) == [
        ("FAC001", 202510, 0.5, 0.7)
    ]


def test_dashboard_splits_timestamp_into_date_parts(spark):
    volumes = make_table(
        spark,
        "fact_volume",
        [make_reading("metric_c_count", datetime(2025, 3, 30, 2, 30), 4.0)],
    )
    weekly_df = review.aggregate_site_weeks(volumes, ["metric_c_count"])
    dashboard = review.build_metric_sheets(volumes, weekly_df, "metric_c_count")[
        "dashboard"
    ]
    assert collect_sorted_rows(dashboard) == [
        ("FAC001", 202513, date(2025, 3, 30), "02:30:00", "Sunday", 4)
    ]


def test_restart_publishes_only_missing_reports(
    spark, odd_folder, tmp_path, stop_before_commit
):
    warehouse = Warehouse(spark, odd_folder)
    stop_before_commit("metric_c_count")
    with pytest.raises(InterruptedError):
        review.publish_weekly_review(warehouse, str(tmp_path), "csv")
    assert get_current_report(spark, str(tmp_path / "metric_c_count")) is None

    reports = review.publish_weekly_review(warehouse, str(tmp_path), "csv")
    versions = {name: report.folder[-1] for name, report in reports.items()}
    assert versions == {**dict.fromkeys(review.REPORTS, "1"), "metric_c_count": "2"}
    assert [len(report.table_names) for report in reports.values()] == [3] * 5
    assert (
        reports["root_cause"].table("dashboard").count()
        == warehouse.table("fact_buffer_events").count()
    )


def test_republishes_when_inputs_change(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "in"))
    for losses in ([1.0], [1.0, 2.0]):
        save_warehouse(
            tmp_path / "in",
            fact_buffer_events=[{"impact_bps": loss} for loss in losses],
        )
        reports = review.publish_weekly_review(
            warehouse, str(tmp_path / "out"), reports=["root_cause"]
        )
        assert collect_sorted_rows(reports["root_cause"].table("total_root_cause")) == [
            (None, sum(losses))
        ]


def test_invalid_input_schema_writes_no_output(spark, tmp_path):
    folder = save_warehouse(tmp_path / "in")
    save_table(tmp_path / "in" / "fact_buffer_events.parquet", "fact_volume", [])
    with pytest.raises(SchemaError):
        review.publish_weekly_review(Warehouse(spark, folder), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()
