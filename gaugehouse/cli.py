"""Command-line interface: ``python -m gaugehouse <job> --input ... --output ...``."""

import argparse
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from gaugehouse.operators.validation import RejectedRowsError
from gaugehouse.plans.companies import (
    cohorts,
    corrections,
    features,
    gaps,
    investors,
    markets,
    overview,
    trend,
    validation,
)
from gaugehouse.plans.exports import inference, timestamps
from gaugehouse.plans.facilities import integrity, pairing, rollups, scorecard
from gaugehouse.plans.facilities.refresh import MetricsStore
from gaugehouse.plans.facilities.sla import SlaTarget
from gaugehouse.plans.forecasts import accuracy, downtime, incidents
from gaugehouse.plans.forecasts.store import ForecastStore
from gaugehouse.plans.health import demographics, examinations, risk
from gaugehouse.plans.prices import history
from gaugehouse.plans.prices.store import CandleStore
from gaugehouse.plans.rates import comparison, exports, variance
from gaugehouse.plans.sales import breakdowns, profit
from gaugehouse.plans.sites import review
from gaugehouse.plans.volumes import periods
from gaugehouse.session import build_session
from gaugehouse.sources.csv import CsvSource
from gaugehouse.sources.reports import FileFormat, Report
from gaugehouse.sources.schemas import SchemaError
from gaugehouse.sources.tables import Warehouse
from gaugehouse.streaming.daily_candles import DailyCandleStream
from gaugehouse.streaming.feeds import FileFeed
from gaugehouse.streaming.forecast_accuracy import ForecastAccuracyStream
from gaugehouse.streaming.quality_units import QualityUnitsStream
from gaugehouse.streaming.shift_variance import ShiftVarianceStream


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` argument."""
    name, value = text.split("=", 1)
    return name, value


def sla_target(text: str) -> SlaTarget:
    """Parse a ``facility:process:minutes`` argument."""
    facility_id, process_name, minutes = text.split(":")
    return SlaTarget(facility_id, process_name, int(minutes))


# CLI flag and argparse settings for each job keyword argument. Omitted flags are not passed to the job.
OPTIONS: dict[str, tuple[str, dict[str, Any]]] = {
    "output": (
        "--output",
        {"required": True, "help": "the folder that holds the result's versions"},
    ),
    "folder": (
        "--input",
        {"help": "a folder of <table>.parquet (default: the session's catalog)"},
    ),
    "names": (
        "--table",
        {"type": assignment, "action": "append", "metavar": "STANDARD_NAME=OWN_NAME"},
    ),
    "csv": ("--csv", {"help": "read the table from this CSV file or folder instead"}),
    "multiline": (
        "--multiline",
        {
            "action": argparse.BooleanOptionalAction,
            "help": "allow line breaks in CSV cells",
        },
    ),
    "file_format": (
        "--format",
        {"choices": ["parquet", "csv"], "help": "of the output (default: parquet)"},
    ),
    "cutoff": (
        "--cutoff",
        {"type": date.fromisoformat, "help": "the last day before the reporting time"},
    ),
    "sla_targets": (
        "--sla",
        {"type": sla_target, "action": "append", "metavar": "FACILITY:PROCESS:MINUTES"},
    ),
    "as_of": (
        "--as-of",
        {
            "type": datetime.fromisoformat,
            "required": True,
            "help": "the UTC time to look back from",
        },
    ),
    "days": ("--days", {"type": int, "help": "how far to look back"}),
    "strict": (
        "--strict",
        {"action": "store_true", "help": "fail if any row is quarantined"},
    ),
    "run_id": (
        "--run-id",
        {"help": "names the run to resume (default: a fingerprint of the input files)"},
    ),
    "focus_year": ("--focus-year", {"type": int, "help": "the year to show by week"}),
    "seed": ("--seed", {"type": int, "help": "of the sample"}),
    "interval": (
        "--interval",
        {
            "help": "keep running with a batch every '1 minute', say (default: stop when done)"
        },
    ),
}

# Jobs that read multiple warehouse tables, with their options.
WAREHOUSE_JOBS = {
    "scorecard": (scorecard.publish_scorecard, "cutoff", "sla_targets"),
    "scorecard-rollups": (rollups.publish_rollups, "cutoff", "sla_targets"),
    "integrity-audit": (integrity.publish_integrity_audit,),
    "forecast-incidents": (incidents.publish_incidents, "cutoff"),
    "downtime-incidents": (downtime.publish_downtime_incidents, "cutoff"),
    "weekly-review": (review.publish_weekly_review, "run_id"),
    "sales-breakdowns": (breakdowns.publish_sales_breakdowns,),
    "sales-profit": (profit.publish_profit_study, "focus_year"),
    "company-corrections": (corrections.publish_corrections,),
}

# Jobs that read a single table from the warehouse or CSV, with their options.
TABLE_JOBS = {
    "forecast-accuracy": (accuracy.publish_accuracy, "cutoff"),
    "downtime-episodes": (downtime.publish_episodes, "cutoff"),
    "rate-review": (review.publish_rate_review,),
    "shift-variance": (variance.publish_shift_variance,),
    "rate-comparison": (comparison.publish_rate_comparison,),
    "ingest-rates": (exports.publish_typed_lines, "strict"),
    "ingest-times": (timestamps.publish_timed_lines,),
    "split-rates": (exports.publish_split,),
    "price-history": (history.publish_price_history, "as_of", "days"),
    "price-rejects": (history.publish_rejects, "strict"),
    "company-overview": (overview.publish_overview, "seed"),
    "company-cohorts": (cohorts.publish_cohorts, "focus_year"),
    "company-gaps": (gaps.publish_missing_audit,),
    "company-fill": (gaps.publish_filled,),
    "company-markets": (markets.publish_markets,),
    "company-validation": (validation.publish_validation,),
    "company-features": (features.publish_features,),
    "investors": (investors.publish_investors,),
    "valuation-trend": (trend.publish_valuation_trend,),
    "period-totals": (periods.publish_period_totals, "focus_year"),
    "demographics": (demographics.publish_demographics,),
    "health-indicators": (examinations.publish_indicators,),
    "health-correlations": (examinations.publish_correlations,),
    "risk-model": (risk.publish_risk_model,),
}

# Streaming jobs, with their input format and feed names.
STREAMS = {
    "stream-shift-variance": (ShiftVarianceStream, "csv", ("EXPORTS",)),
    "stream-forecast-accuracy": (ForecastAccuracyStream, "parquet", ("FORECASTS",)),
    "stream-quality-units": (QualityUnitsStream, "parquet", ("EVENTS", "STATUSES")),
    "stream-daily-candles": (DailyCandleStream, "parquet", ("RESPONSES",)),
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, whose ``run`` takes the session and remaining parsed arguments."""
    parser = argparse.ArgumentParser(
        prog="gaugehouse", description="Operational reports on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add(
        name: str, job: Callable, run: Callable, *options: str
    ) -> argparse.ArgumentParser:
        summary = job.__doc__.splitlines()[0].replace("``", "")
        help_text = summary.replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=summary,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(run=run, job=job)
        for option in ("output", *options):
            flag, settings = OPTIONS[option]
            subparser.add_argument(flag, dest=option, **settings)
        return subparser

    def add_with_inputs(
        name: str,
        job: Callable,
        run: Callable,
        inputs: str | tuple[str, ...],
        *options: str,
    ) -> None:
        """Add a subcommand whose ``--input`` takes one value per name in ``inputs``, or one or more for a string."""
        nargs = "+" if isinstance(inputs, str) else len(inputs)
        add(name, job, run, *options).add_argument(
            "--input", dest="inputs", required=True, nargs=nargs, metavar=inputs
        )

    for name, (job, *options) in WAREHOUSE_JOBS.items():
        add(name, job, _run_with_source, "folder", "names", "file_format", *options)
    for name, (job, *options) in TABLE_JOBS.items():
        add(
            name,
            job,
            _run_with_source,
            "folder",
            "names",
            "csv",
            "multiline",
            "file_format",
            *options,
        )
    add_with_inputs(
        "month-shares",
        periods.publish_month_shares,
        _run_with_csv_list,
        "CSV",
        "file_format",
    )
    add_with_inputs(
        "pairing",
        pairing.publish_pairing_study,
        _run_with_csv_args,
        ("HOURS_CSV", "EVENTS_CSV"),
        "file_format",
    )
    add_with_inputs(
        "infer-csv",
        inference.publish_inferred,
        _run_with_named_inputs,
        "NAME=CSV",
        "file_format",
    )
    add_with_inputs(
        "refresh-metrics", MetricsStore, _run_batch_merge, ("LANDING",), "cutoff"
    )
    add_with_inputs("merge-forecasts", ForecastStore, _run_batch_merge, ("LANDING",))
    add_with_inputs("merge-candles", CandleStore, _run_batch_merge, ("LANDING",))
    for name, (stream_cls, feed_format, feed_names) in STREAMS.items():
        add_with_inputs(
            name,
            stream_cls,
            partial(_run_stream, feed_format=feed_format),
            feed_names,
            "interval",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its output path. Return exit code 1 if the input fails validation."""
    args = vars(build_parser().parse_args(argv))
    run = args.pop("run")
    try:
        result = run(SparkSession.getActiveSession() or build_session(), **args)
    except (SchemaError, RejectedRowsError) as error:
        print(f"gaugehouse: {error}", file=sys.stderr)
        return 1
    print(result.folder if isinstance(result, Report) else args["output"])
    return 0


def _run_with_source(
    spark: SparkSession,
    job: Callable,
    folder: str | None = None,
    names: Sequence[tuple[str, str]] = (),
    csv: str | None = None,
    multiline: bool | None = None,
    **options: Any,
) -> Any:
    return job(
        (
            Warehouse(spark, folder, dict(names))
            if csv is None
            else CsvSource(spark, csv, multiline)
        ),
        **options,
    )


def _run_with_csv_list(
    spark: SparkSession, job: Callable, inputs: Sequence[str], **options: Any
) -> Report:
    return job([CsvSource(spark, path) for path in inputs], **options)


def _run_with_csv_args(
    spark: SparkSession, job: Callable, inputs: Sequence[str], **options: Any
) -> Report:
    return job(*(CsvSource(spark, path) for path in inputs), **options)


def _run_with_named_inputs(
    spark: SparkSession, job: Callable, inputs: Sequence[str], **options: Any
) -> Report:
    return job(spark, dict(map(assignment, inputs)), **options)


def _run_batch_merge(
    spark: SparkSession,
    job: Callable,
    inputs: Sequence[str],
    output: str,
    **options: Any,
) -> None:
    job(spark, output, **options).merge_landed(*inputs)


def _run_stream(
    spark: SparkSession,
    job: Callable,
    inputs: Sequence[str],
    output: str,
    feed_format: FileFormat,
    **options: Any,
) -> None:
    job(spark, output).start(
        *(FileFeed(path, feed_format) for path in inputs), **options
    ).awaitTermination()
