"""Recent price history per market pair, and quarantining of invalid API responses."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by

from gaugehouse.functions.dates import extract_date
from gaugehouse.operators.filters import filter_lookback
from gaugehouse.operators.ranking import deduplicate_by_precedence
from gaugehouse.operators.validation import require_empty
from gaugehouse.sources.candles import (
    MEASURES,
    decode_responses,
    explode_candles,
    get_rejected_responses,
)
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import materialize

CANDLE_KEY = ("pair", "close_time")
LOOKBACK_DAYS = 7

# The API revises recent candles, so the most recently fetched version takes precedence.
PRECEDENCE = ("fetched_at", "response_id", "list_position")


def latest_candles(candles: DataFrame) -> DataFrame:
    """Deduplicate ``explode_candles`` output, keeping the latest candle per pair and hour."""
    return deduplicate_by_precedence(candles, CANDLE_KEY, PRECEDENCE)


def get_recent_candles(
    decoded: DataFrame, as_of: datetime, days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return hourly candles from ``days`` before ``as_of`` onwards. Older rows are filtered out before the shuffle."""
    recent = filter_lookback(explode_candles(decoded), "close_time", days, as_of)
    return latest_candles(recent).select(*CANDLE_KEY, *MEASURES)


def aggregate_daily_candles(hourly_candles: DataFrame) -> DataFrame:
    """Roll up ``latest_candles`` output to one candle per pair and UTC date, with the number of ``hours`` covered."""
    return hourly_candles.groupBy("pair", extract_date("close_time").alias("date")).agg(
        min_by("open_price", "close_time").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "close_time").alias("close_price"),
        F.sum("volume").alias("volume"),
        count("*").alias("hours"),
    )


def publish_price_history(
    source: TableSource,
    output: str,
    as_of: datetime,
    days: int = LOOKBACK_DAYS,
    file_format: FileFormat = "parquet",
) -> Report:
    """Publish recent hourly candles per market pair from stored price API responses.

    The report contains the ``candles`` table, partitioned by pair, and ``rejects``. Each payload is decoded once.
    """
    decoded = materialize(decode_responses(source.table("price_responses")))
    tables = {
        "candles": get_recent_candles(decoded, as_of, days).hint("rebalance", "pair"),
        "rejects": get_rejected_responses(decoded),
    }
    return publish_report(tables, output, file_format, split_by={"candles": ["pair"]})


def publish_rejects(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    strict: bool = False,
) -> Report:
    """Quarantine price responses that report an error, contain no data or cannot be decoded.

    The report contains the ``rejects`` table. If ``strict``, the job fails after publishing when it is not empty.
    """
    rejects = get_rejected_responses(decode_responses(source.table("price_responses")))
    report = publish_report({"rejects": rejects}, output, file_format)
    if strict:
        require_empty(
            report.table("rejects"),
            f"price responses were rejected; see {report.path('rejects')}",
        )
    return report
