from datetime import datetime

import pytest

from gaugehouse.plans.exploration.distributions import histogram_fixed
from gaugehouse.plans.forecasts import accuracy, queries
from gaugehouse.plans.forecasts.store import ForecastStore, current_versions
from gaugehouse.sources.stored import BatchId
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    make_table,
    get_physical_plan,
    collect_sorted_rows,
    save_table,
    save_warehouse,
)

HOUR = datetime(2025, 1, 7, 9)
FORECAST = {
    "facility_id": "FAC001",
    "forecast_timestamp": HOUR,
    **dict.fromkeys(accuracy.VALUE_COLUMNS, 1_000.0),
}


def test_alignment_status_uses_unrounded_difference(spark):
    actuals = {"actual_value_a": 1_050.04, "actual_value_b": 1_050.0}
    forecasts_df = make_table(spark, "fact_forecast", [FORECAST | actuals])
    row = accuracy.compute_daily_accuracy(forecasts_df).first()
    assert (row.forecast_a_pct_diff, row.forecast_a_alignment_status) == (
        5.0,
        "Not Aligned",
    )
    assert (row.forecast_b_pct_diff, row.forecast_b_alignment_status) == (
        5.0,
        "Aligned",
    )


def test_incident_join_fans_out_in_listing_without_inflating_totals(spark, tmp_path):
    downtime = {
        "facility_id": "FAC001",
        "facility_type": "hub",
        "start_time": HOUR,
        "total_hours": 2,
    }
    incident = {"facility_id": "FAC001", "event_date": HOUR, "event_units": 5}
    warehouse_dir = save_warehouse(
        tmp_path,
        fact_forecast=[FORECAST],
        fact_performance=[{**downtime, "process_name": name} for name in "ab"],
        fact_quality_events=[{**incident, "event_id": n} for n in range(3)],
        fact_event_status=[{"event_id": n, "status": "approved"} for n in range(3)] * 2,
    )
    assert queries.forecast_incidents(spark, warehouse_dir).count() == 6
    assert collect_sorted_rows(queries.forecast_miss_drivers(spark, warehouse_dir)) == [
        (None, "Aligned", 1, 4, 15, 100)
    ]


def test_current_versions_keeps_latest_record(spark):
    versions = [
        {
            **FORECAST,
            "last_update_date": datetime(2025, 1, 9),
            "forecast_value_a": None,
        },
        {**FORECAST, "last_update_date": datetime(2025, 1, 8)},
        FORECAST,
    ]
    current_df = current_versions(make_table(spark, "fact_forecast", versions))
    assert collect_sorted_rows(
        current_df.select("last_update_date", "forecast_value_a")
    ) == [(datetime(2025, 1, 9), None)]


@pytest.mark.parametrize("stopped_table", ["current", "quarantine"])
def test_store_state_is_independent_of_batching_and_interruptions(
    spark, tmp_path, stop_before_commit, stopped_table
):
    records = generate_edge_case_tables()["fact_forecast"]
    for batch_index in range(3):
        save_table(
            tmp_path / "landing" / f"batch-{batch_index}.parquet",
            "fact_forecast",
            records[batch_index::3],
        )
    store = ForecastStore(spark, str(tmp_path / "store"))

    stop_before_commit(stopped_table, skipped=1)
    with pytest.raises(InterruptedError):
        store.merge_landed(str(tmp_path / "landing"))
    assert store.current.read().count() > 0
    for _ in range(2):
        store.merge_landed(str(tmp_path / "landing"))

    assert collect_sorted_rows(store.current.read()) == collect_sorted_rows(
        current_versions(make_table(spark, "fact_forecast", records))
    )
    null_key_records = [
        record
        for record in records
        if record["facility_id"] is None or record["forecast_timestamp"] is None
    ]
    assert collect_sorted_rows(store.quarantine.read()) == collect_sorted_rows(
        make_table(spark, "fact_forecast", null_key_records)
    )


def test_upsert_rewrites_only_affected_date_partition(spark, tmp_path):
    week_records = [
        {**FORECAST, "forecast_timestamp": HOUR.replace(day=day)}
        for day in range(6, 13)
    ]
    store = ForecastStore(spark, str(tmp_path))
    store.merge(make_table(spark, "fact_forecast", week_records), BatchId("week"))
    dirs_before = store.current.part_folders()
    store.merge(
        make_table(spark, "fact_forecast", [{**FORECAST, "last_update_date": HOUR}]),
        BatchId("revision"),
    )
    assert [
        day
        for day, dirs in store.current.part_folders().items()
        if dirs != dirs_before[day]
    ] == ["2025-01-07"]


def test_predicates_on_doubles_are_pushed_down_and_nan_is_treated_as_missing(
    spark, tmp_path, written_plans
):
    warehouse_dir = save_warehouse(
        tmp_path, fact_forecast=[FORECAST, {**FORECAST, "actual_value_a": float("nan")}]
    )
    assert (
        queries.forecast_accuracy(spark, warehouse_dir).first().actual_value_a == 1_000
    )
    assert all(
        f"GreaterThan({name},0.0)" in written_plans[0]
        for name in accuracy.VALUE_COLUMNS
    )
    assert "LessThanOrEqual(weight,100.0)" in get_physical_plan(
        histogram_fixed(spark, warehouse_dir)
    )
