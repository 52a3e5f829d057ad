from datetime import date

import pytest
from gaugehouse.plans.exports.timestamps import publish_timed_lines
from gaugehouse.plans.rates import comparison, exports, variance
from gaugehouse.sources.csv import CsvSource
from gaugehouse.sources.reports import write_table
from gaugehouse.sources.schemas import SchemaError
from gaugehouse.sources.tables import Warehouse
from tests.support import make_table, collect_sorted_rows

WARM_UP = [("09:00", "1", "9999")] * variance.WARM_UP_LINES


def make_export_text(export_name, first_line_id, readings, overrides=False):
    """Return CSV text for a synthetic export, with the data rows in reverse order."""
    header = ",".join(variance.READING_COLUMNS) + (
        ",override_column_1,override_column_2" if overrides else ""
    )
    lines = [
        f"{line_id},{export_name},2025-03-30T{time_of_day}:00.000Z,{planned},{actual}"
        + (",x,y" if overrides else "")
        for line_id, (time_of_day, planned, actual) in enumerate(
            readings, first_line_id
        )
    ]
    return "\n".join([header, *reversed(lines)])


def test_shift_variance_from_exports_with_and_without_overrides(spark, tmp_path):
    source_dir = tmp_path / "exports"
    source_dir.mkdir()
    valid_readings = [
        ("08:00", "1000", "1050.04"),
        ("11:00", "0.125", "0.135"),
        ("02:30", "0", "5"),
    ]
    invalid_readings = [
        ("10:35", "1", "1"),
        ("18:32", "1", "1"),
        ("08:00", "null", "1"),
        ("25:00", "1", "1"),
    ]
    (source_dir / "a.csv").write_text(
        make_export_text("a", 100, [*WARM_UP, *valid_readings])
    )
    (source_dir / "b.csv").write_text(
        make_export_text("b", 0, [*WARM_UP, *invalid_readings], overrides=True)
    )
    (source_dir / "short.csv").write_text(
        make_export_text("short", 200, [("21:00", "1", "1")] * 3)
    )

    summary_df = variance.publish_shift_variance(
        CsvSource(spark, str(source_dir)), str(tmp_path / "out")
    ).table("summary")
    assert [tuple(row) for row in summary_df.collect()] == [
        ("P1", "Day", 5.0, 1000.0, 1050.04, "Aligned"),
        ("P2", "Day", 16.67, 0.12, 0.14, "Not Aligned"),
        ("P6", "Night", None, 0.0, 5.0, "Not Aligned"),
    ]


def test_rate_comparison_uses_unweighted_mean_of_interval_means(spark, tmp_path):
    shift_fields = {"process_group": "PROCESS_A", "shift": " Day\t", "dow": "mon"}
    base_row = {**shift_fields, "interval_start_local": "2025-03-30 02:15:00"}
    repeated_row = {
        **base_row,
        "interval_end_local": "2025-03-30 03:00:00",
        "predicted_rate": "90",
        "actual_rate": "100",
    }
    single_row = {
        **base_row,
        "interval_end_local": "2025-03-30 04:00:00",
        "predicted_rate": "103.8",
        "actual_rate": "n/a",
    }
    write_table(
        make_table(spark, "rate_exports", [*[repeated_row] * 9, single_row]),
        str(tmp_path / "exports"),
        "csv",
    )

    report = comparison.publish_rate_comparison(
        CsvSource(spark, str(tmp_path / "exports")), str(tmp_path / "out")
    )
    assert collect_sorted_rows(report.table("summary")) == [
        ("PROCESS_A", "Front End", "Day", "02:15 GMT", "03:00 GMT", 90, 100, None),
        ("PROCESS_A", "Front End", "Day", "02:15 GMT", "04:00 GMT", 103.8, None, None),
    ]
    assert collect_sorted_rows(report.table("deviation")) == [
        ("PROCESS_A", "Front End Day", 96.9, 100, None, "-3.10%")
    ]


def test_rate_comparison_raises_on_missing_columns(spark, tmp_path):
    (tmp_path / "a.csv").write_text(make_export_text("a", 0, WARM_UP))
    with pytest.raises(SchemaError, match="process_group"):
        comparison.publish_rate_comparison(
            CsvSource(spark, str(tmp_path)), str(tmp_path / "out")
        )


def test_split_is_idempotent_and_partitions_are_independently_readable(
    spark, odd_folder, tmp_path
):
    reports = [
        exports.publish_split(Warehouse(spark, odd_folder), str(tmp_path))
        for _ in range(2)
    ]
    assert collect_sorted_rows(reports[0].table("lines")) == collect_sorted_rows(
        reports[1].table("lines")
    )
    partition_df = spark.read.parquet(
        f"{reports[1].path('lines')}/process_group=PROCESS_A/shift=Day"
    )
    assert (
        0
        < partition_df.count()
        == reports[1]
        .table("lines")
        .filter("process_group = 'PROCESS_A' AND shift = 'Day'")
        .count()
    )


def test_shift_means_keep_full_precision_and_exclude_high_precision_warm_up_rates(
    spark, tmp_path
):
    warm_up = [
        ("08:00", "0.99999999999999999", "-0.00000000000000001")
    ] * variance.WARM_UP_LINES
    readings = [
        ("08:00", "1.0149999999999999", "1000000000000000000"),
        ("08:00", "1.015", "2"),
    ]
    (tmp_path / "a.csv").write_text(make_export_text("a", 0, [*warm_up, *readings]))
    exports_df = CsvSource(spark, str(tmp_path)).table(
        "rate_exports", variance.READING_COLUMNS
    )
    [row] = variance.shift_summary(exports_df).collect()
    assert (row.planned_average, row.actual_average) == (1.01, 5e17)


def test_each_file_is_parsed_with_its_most_common_timestamp_format(spark, tmp_path):
    # Synthetic timestamps, some deliberately unparseable.
    timestamps_by_file = {
        "british": [
            "02/04/2025 20:05:00",
            "30/03/2025 02:30:00",
            "30/03/2025 02:30:00",
            "04/13/2025 08:00:00",
            "",
        ],
        "either": ["02/04/2025 20:05:00"],
        "twelve": [
            "4/2/2025 12:05:00 AM",
            "04/2/2025 8:05:00 PM",
            "4/2/2025 13:05:00 PM",
            "2/30/2025 8:05:00 PM",
        ],
        "none": ["pending"],
    }
    rows = [
        f"{name},{timestamp}"
        for name, timestamps in timestamps_by_file.items()
        for timestamp in timestamps
    ]
    lines = [
        "line_id,export_file,interval_start_local",
        *(f"{line_id},{row}" for line_id, row in enumerate(rows)),
    ]
    (tmp_path / "times.csv").write_text("\n".join(lines))

    report = publish_timed_lines(
        CsvSource(spark, str(tmp_path / "times.csv")), str(tmp_path / "out")
    )
    assert collect_sorted_rows(report.table("files")) == [
        ("british", "day_first", False, 5, 3, 1, 1),
        ("either", "month_first", True, 1, 1, 0, 0),
        ("none", None, False, 1, 0, 0, 1),
        ("twelve", "month_first_12h", False, 4, 1, 0, 3),
    ]
    parsed_times = dict(
        report.table("lines").select("line_id", "parsed_time").collect()
    )
    assert [parsed_times[line_id].isoformat() for line_id in (0, 1, 5, 6)] == [
        "2025-04-02T20:05:00",
        "2025-03-30T02:30:00",
        "2025-02-04T20:05:00",
        "2025-04-02T00:05:00",
    ]
