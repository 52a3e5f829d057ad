from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from gaugehouse.sources.reports import get_current_report, publish_report
from gaugehouse.sources.tables import create_inline_table
from tests.support import collect_sorted_rows


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_round_trip_preserves_schema_and_rows(spark, tmp_path, file_format):
    rows = [("007", "", date(2025, 1, 1), True), ("a/b=c", None, None, None)]
    df = create_inline_table(
        spark, rows, "kind string, `a.b` string, day date, flag boolean"
    )
    tables = {"plain": df, "split": df, "empty": df.limit(0)}
    publish_report(
        tables,
        str(tmp_path),
        file_format,
        split_by={"split": ["kind"], "empty": ["kind"]},
    )

    report = get_current_report(spark, str(tmp_path))
    for name, expected in tables.items():
        assert report.table(name).dtypes == df.dtypes
        assert collect_sorted_rows(report.table(name)) == collect_sorted_rows(expected)
    assert collect_sorted_rows(report.row_counts()) == [
        ("empty", 0),
        ("plain", 2),
        ("split", 2),
    ]


def test_rerun_replaces_current_report_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    first_report = publish_report({"numbers": spark.range(3)}, str(tmp_path))
    publish_report({"numbers": spark.range(2)}, str(tmp_path))
    assert get_current_report(spark, str(tmp_path)).table("numbers").count() == 2
    assert first_report.table("numbers").count() == 3
    assert (tmp_path / "notes.txt").exists()


def test_partially_written_report_never_becomes_current(spark, tmp_path):
    failing_tables = {
        "good": spark.range(5),
        "bad": spark.range(1).select(raise_error("broken").cast("int").alias("x")),
    }
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish_report(failing_tables, str(tmp_path))
    assert get_current_report(spark, str(tmp_path)) is None

    publish_report({"good": spark.range(3)}, str(tmp_path))
    with pytest.raises((PySparkException, Py4JJavaError)):
        publish_report(failing_tables, str(tmp_path))
    assert get_current_report(spark, str(tmp_path)).table("good").count() == 3
