from datetime import date, datetime

import pytest

from gaugehouse.sources.schemas import SchemaError
from gaugehouse.sources.tables import Warehouse, create_inline_table
from tests.support import collect_sorted_rows, save_table


def test_reads_catalog_table_by_mapped_name_and_widens_types(spark):
    rows = [(float("nan"), "C1", date(2025, 1, 1), "extra")]
    source_df = create_inline_table(
        spark,
        rows,
        "total_value float, country_code string, snapshot_date date, note string",
    )
    source_df.createOrReplaceGlobalTempView("country_values")
    warehouse = Warehouse(
        spark, names={"fact_daily_value": "global_temp.country_values"}
    )
    assert collect_sorted_rows(warehouse.table("fact_daily_value")) == [
        ("C1", datetime(2025, 1, 1), None)
    ]


def test_schema_error_lists_all_mismatches(spark, tmp_path):
    create_inline_table(spark, [("7",)], "event_id string").write.parquet(
        str(tmp_path / "fact_event_status.parquet")
    )
    with pytest.raises(
        SchemaError,
        match="fact_event_status: event_id is string, not bigint; status is absent",
    ):
        Warehouse(spark, str(tmp_path)).table("fact_event_status")


def test_fingerprint_changes_only_when_files_change(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    path = tmp_path / "fact_event_status.parquet"
    save_table(path, "fact_event_status", [{"event_id": 1}])
    original_fingerprint = warehouse.fingerprint("fact_event_status")
    assert warehouse.fingerprint("fact_event_status") == original_fingerprint
    save_table(path, "fact_event_status", [{"event_id": 2}])
    assert warehouse.fingerprint("fact_event_status") != original_fingerprint
