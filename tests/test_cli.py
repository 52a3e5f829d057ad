import inspect

import pytest

from gaugehouse import cli
from gaugehouse.plans.forecasts.store import ForecastStore
from gaugehouse.sources.reports import get_current_report, write_table
from gaugehouse.sources.tables import read_table
from gaugehouse.streaming.forecast_accuracy import ForecastAccuracyStream
from tests.odd_tables import generate_edge_case_tables
from tests.support import collect_sorted_rows, save_table


@pytest.mark.parametrize("name", [*cli.WAREHOUSE_JOBS, *cli.TABLE_JOBS])
def test_job_signature_accepts_all_cli_options(name):
    job, *options = (cli.WAREHOUSE_JOBS | cli.TABLE_JOBS)[name]
    assert {"output", "file_format", *options} <= set(inspect.signature(job).parameters)


def test_help_lists_jobs():
    assert "weekly-review" in cli.build_parser().format_help()


def test_options_are_passed_to_job(spark, odd_folder, tmp_path, capsys):
    options = ["--format", "csv", "--cutoff", "2025-12-31", "--sla", "FAC001:Pack:30"]
    assert (
        cli.main(
            ["scorecard", "--input", odd_folder, "--output", str(tmp_path), *options]
        )
        == 0
    )
    report = get_current_report(spark, str(tmp_path))
    assert (capsys.readouterr().out.strip(), report.file_format) == (
        report.folder,
        "csv",
    )
    targets = (
        report.table("scorecard")
        .filter("unit = 'mins'")
        .select("metric", "year")
        .distinct()
    )
    assert collect_sorted_rows(targets) == [("SLA - Pack", 2026)]


def test_csv_and_parquet_inputs_produce_same_report(spark, odd_folder, tmp_path):
    write_table(
        read_table(spark, odd_folder, "companies"), str(tmp_path / "export"), "csv"
    )
    sources = {"--input": odd_folder, "--csv": str(tmp_path / "export")}
    rankings = []
    for flag, path in sources.items():
        assert (
            cli.main(["company-markets", flag, path, "--output", str(tmp_path / "out")])
            == 0
        )
        rankings.append(
            collect_sorted_rows(
                get_current_report(spark, str(tmp_path / "out")).table("ranking")
            )
        )
    assert rankings[0] == rankings[1] != []


def test_schema_mismatch_exits_with_error_message(spark, odd_folder, tmp_path, capsys):
    invalid_table_args = ["--table", "fact_forecast=region"]
    args = [
        "forecast-accuracy",
        "--input",
        odd_folder,
        "--output",
        str(tmp_path),
        *invalid_table_args,
    ]
    assert cli.main(args) == 1
    assert "facility_id is absent" in capsys.readouterr().err


def test_merge_and_streaming_jobs_ingest_from_landing_folder(spark, tmp_path):
    save_table(
        tmp_path / "landing" / "0.parquet",
        "fact_forecast",
        generate_edge_case_tables()["fact_forecast"],
    )
    for job in ("merge-forecasts", "stream-forecast-accuracy"):
        assert (
            cli.main(
                [
                    job,
                    "--input",
                    str(tmp_path / "landing"),
                    "--output",
                    str(tmp_path / job),
                ]
            )
            == 0
        )
    assert (
        ForecastStore(spark, str(tmp_path / "merge-forecasts")).current.read().count()
        > 0
    )
    assert (
        ForecastAccuracyStream(spark, str(tmp_path / "stream-forecast-accuracy"))
        .result()
        .count()
        > 0
    )
