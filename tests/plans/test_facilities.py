import re
from collections import Counter
from datetime import date, datetime, timedelta
from pathlib import Path

import pandas as pd
import pytest

from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.plans.facilities import integrity, metrics, queries, refresh, scorecard
from gaugehouse.plans.facilities.sla import SlaTarget
from gaugehouse.plans.volumes.counts import UNITS_PROCESSED
from gaugehouse.sources.tables import Warehouse
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted_rows,
    save_table,
    save_warehouse,
)

DAY = datetime(2025, 1, 7)
SAME_WEEK_NUMBER = datetime(2026, 1, 6)
OTHER_DAY = datetime(2025, 6, 3)

FACILITY = {"facility_id": "FAC001"}
ONE_FULL_DAY = {
    "dim_facility": [
        {**FACILITY, "facility_type": "hub", "country": "Country1", "hub_id": "H1"}
    ],
    "fact_volume": [
        {
            **FACILITY,
            "metric_type": UNITS_PROCESSED,
            "metric_date": DAY,
            "volume_metric": 400,
        }
    ],
    "fact_daily_value": [
        {"country_code": "C1", "snapshot_date": DAY, "total_value": 1}
    ],
    "fact_performance": [
        {
            **FACILITY,
            "facility_type": "hub",
            "start_time": DAY,
            **dict.fromkeys(metrics.HOURS_TO_BPS_COLUMNS, hours),
        }
        for hours in (1, 3)
    ],
    "fact_quality_events": [
        {"event_id": 1, **FACILITY, "event_date": DAY, "event_units": 9},
        {
            "event_id": 2,
            "facility_id": "FAC009",
            "event_date": OTHER_DAY,
            "event_units": 4,
        },
    ],
    "fact_event_status": [{"event_id": 1, "status": "approved"}],
    "fact_buffer_events": [{**FACILITY, "event_start": DAY, "minutes_affected": 90}],
}


def write_input_tables(folder, **tables):
    for name, records in tables.items():
        save_table(folder / f"{name}.parquet", name, records)
    return str(folder)


def test_scorecard_has_fourteen_rows_for_day_with_all_metrics(spark, tmp_path):
    rows = collect_sorted_rows(
        queries.facility_scorecard(spark, save_warehouse(tmp_path, **ONE_FULL_DAY))
    )
    assert [row[0] for row in rows] == list(range(1, 15))
    assert [row[-1] for row in rows] == [*[50] * 5, 90, 120, 9, *[1.5] * 6]
    assert rows[5][1:5] == ("Output", "Speed", "SLA - ProcessA", "mins")
    assert rows[5][5:] == (DAY.date(), 2, 2025, "C1", "FAC001", "ProcessA", 90)


def test_scorecard_cutoff_and_sla_targets_are_configurable(spark, tmp_path):
    warehouse = Warehouse(spark, save_warehouse(tmp_path, **ONE_FULL_DAY))
    output_dir = str(tmp_path / "out")
    custom_targets_report = scorecard.publish_scorecard(
        warehouse, output_dir, sla_targets=[SlaTarget("FAC001", "Pack", 30)]
    )
    assert collect_sorted_rows(
        custom_targets_report.table("scorecard")
        .where("unit = 'mins'")
        .select("metric", "metric_value")
    ) == [("SLA - Pack", 30)]
    later_cutoff_report = scorecard.publish_scorecard(
        warehouse, output_dir, cutoff=date(2025, 2, 1), sla_targets=[]
    )
    assert later_cutoff_report.table("scorecard").isEmpty()


@pytest.mark.usefixtures("like_a_cluster")
def test_scorecard_is_numbered_and_sorted_across_part_files(
    spark, odd_folder, tmp_path
):
    report = scorecard.publish_scorecard(Warehouse(spark, odd_folder), str(tmp_path))
    assert_matches_sql(
        report.table("scorecard"), load_sql_definition("facility_scorecard"), odd_folder
    )
    part_files = sorted(Path(report.path("scorecard")).glob("part-*"))
    written_pdf = pd.concat(map(pd.read_parquet, part_files), ignore_index=True)
    assert len(part_files) > 1
    assert written_pdf.sort_values(
        ["date", "facility_id", "row_num"]
    ).index.is_monotonic_increasing


def test_scorecard_scans_each_fact_table_once(spark, odd_folder, written_plans):
    queries.facility_scorecard(spark, odd_folder)
    scan_counts = Counter(
        re.findall(r"Location: .*/(fact_\w+)\.parquet", "\n".join(written_plans))
    )
    assert scan_counts == dict.fromkeys(metrics.FacilityTables._fields[1:], 1)


def test_scans_use_predicate_pushdown_and_column_pruning(
    spark, odd_folder, written_plans
):
    plan = get_physical_plan(queries.performance_bps(spark, odd_folder)) + "".join(
        written_plans
    )
    assert "GreaterThanOrEqual(start_time,2025-01-01T00:00)" in plan
    assert f"EqualTo(metric_type,{UNITS_PROCESSED})" in plan
    assert "total_hours" not in plan
    assert "EqualTo(facility_id,FAC002)" in get_physical_plan(
        queries.facility_lookup(spark, odd_folder)
    )


def test_integrity_audit_publishes_violating_rows(spark, tmp_path):
    warehouse = Warehouse(spark, save_warehouse(tmp_path, **ONE_FULL_DAY))
    report = integrity.publish_integrity_audit(warehouse, str(tmp_path / "out"))
    violations_df = report.table("fact_quality_events").select("rule", "event_id")
    assert collect_sorted_rows(violations_df) == [
        ("no_status", 2),
        ("unknown_facility", 2),
    ]
    assert report.table("summary").count() == 21


def test_incremental_refresh_rewrites_only_affected_date_partitions(spark, tmp_path):
    store = refresh.MetricsStore(spark, str(tmp_path / "store"))
    store.apply(write_input_tables(tmp_path / "first", **ONE_FULL_DAY))

    store.apply(
        write_input_tables(
            tmp_path / "approval",
            fact_event_status=[{"event_id": 2, "status": "approved"}],
        )
    )
    assert store.metrics.last_changed_parts() == ["2025-06-03"]
    june_partition_dirs = store.metrics.part_folders()["2025-06-03"]

    next_year_record = {
        **ONE_FULL_DAY["fact_volume"][0],
        "metric_date": SAME_WEEK_NUMBER,
        "volume_metric": 1_200,
    }
    store.apply(
        write_input_tables(tmp_path / "volumes", fact_volume=[next_year_record])
    )
    assert store.metrics.part_folders()["2025-06-03"] == june_partition_dirs
    assert collect_sorted_rows(
        store.metrics.read().select("date", "metric_a_bps", "total_event_units")
    ) == [
        (DAY.date(), 25, 9),
        (OTHER_DAY.date(), None, 4),
    ]


def test_interrupted_and_replayed_batches_match_full_recompute(
    spark, odd_folder, tmp_path, stop_before_commit
):
    tables = {
        name: records
        for name, records in generate_edge_case_tables().items()
        if name in metrics.FacilityTables._fields
    }
    facilities = tables.pop("dim_facility")
    landing_dir = tmp_path / "landing"
    write_input_tables(
        landing_dir / "1-most",
        dim_facility=facilities[::2],
        **{name: rows[3:] for name, rows in tables.items()},
    )
    write_input_tables(landing_dir / "2-facilities", dim_facility=facilities[1::2])
    write_input_tables(
        landing_dir / "3-late", **{name: rows[:3] for name, rows in tables.items()}
    )

    store = refresh.MetricsStore(spark, str(tmp_path / "store"))
    stop_before_commit("fact_performance")
    stop_before_commit("metrics", skipped=2)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            store.merge_landed(str(landing_dir))
    for _ in range(2):
        store.merge_landed(f"{landing_dir}/")
    assert store.metrics.applied_sources() == ["1-most", "2-facilities", "3-late"]
    assert_matches_sql(
        store.metrics.read(), load_sql_definition("facility_day_metrics"), odd_folder
    )


def test_batch_can_span_thousands_of_date_partitions(spark, tmp_path):
    events = [
        {
            "event_id": n,
            **FACILITY,
            "event_date": DAY + timedelta(2 * n),
            "event_units": n,
        }
        for n in range(2_000)
    ]
    approvals = [{"event_id": n, "status": "approved"} for n in (0, 1_999)]
    store = refresh.MetricsStore(spark, str(tmp_path / "store"))
    store.apply(
        write_input_tables(
            tmp_path / "history",
            fact_quality_events=events,
            fact_event_status=approvals,
        )
    )
    assert len(store.metrics.last_changed_parts()) == 2_000
    assert collect_sorted_rows(store.metrics.read().select("total_event_units")) == [
        (0,),
        (1_999,),
    ]


def test_missing_batch_path_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh.MetricsStore(spark, str(tmp_path / "store")).apply(
            str(tmp_path / "absent")
        )
