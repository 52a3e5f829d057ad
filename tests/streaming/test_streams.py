"""Check that each stream matches its batch report, regardless of micro-batch boundaries or failure point."""

from datetime import date, datetime

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.plans.facilities.queries import approved_quality_units
from gaugehouse.plans.prices.history import aggregate_daily_candles, latest_candles
from gaugehouse.plans.rates.variance import shift_summary
from gaugehouse.sources.candles import decode_responses, explode_candles
from gaugehouse.sources.reports import write_table
from gaugehouse.sources.schemas import SCHEMAS
from gaugehouse.sources.tables import read_table
from gaugehouse.streaming.daily_candles import DailyCandleStream
from gaugehouse.streaming.feeds import FileFeed
from gaugehouse.streaming.forecast_accuracy import ForecastAccuracyStream
from gaugehouse.streaming.quality_units import QualityUnitsStream
from gaugehouse.streaming.shift_variance import ShiftVarianceStream
from tests.odd_tables import candle, generate_edge_case_tables, payload
from tests.support import assert_matches_sql, collect_sorted_rows, save_table


def make_three_batch_feed(folder, table_name):
    records = generate_edge_case_tables()[table_name]
    for batch_number in range(3):
        save_table(
            folder / table_name / f"{batch_number}.parquet",
            table_name,
            records[batch_number::3],
        )
    return FileFeed(str(folder / table_name), files_per_batch=1)


def stop_and_resume(stream, *feeds):
    with pytest.raises(StreamingQueryException, match="stopped before the commit"):
        stream.start(*feeds).awaitTermination()
    assert stream.result().count() > 0
    stream.start(*feeds).awaitTermination()


def test_shift_variance_matches_batch_after_restart(
    spark, odd_folder, tmp_path, stop_before_commit
):
    exports = read_table(spark, odd_folder, "rate_exports")
    write_table(
        exports.repartitionByRange(3, "export_file"), str(tmp_path / "feed"), "csv"
    )
    stream = ShiftVarianceStream(spark, str(tmp_path / "stream"))
    stop_before_commit("totals", skipped=2)
    stop_and_resume(
        stream,
        FileFeed(str(tmp_path / "feed"), "csv", files_per_batch=1, multiline=True),
    )
    assert collect_sorted_rows(stream.result()) == collect_sorted_rows(
        shift_summary(exports)
    )


def test_shift_variance_accepts_trailing_override_columns(spark, tmp_path):
    # Each synthetic export contains six identical readings.
    reading = {"interval_start_local": "2025-01-06 09:00:00", "planned_rate": "100"}
    (tmp_path / "feed").mkdir()
    for name, actual_rate, extra_columns in [
        ("plain", "102", []),
        ("overridden", "104", ["override_column_1"]),
    ]:
        lines = [
            {
                **reading,
                "line_id": line_id,
                "export_file": name,
                "actual_rate": actual_rate,
            }
            for line_id in range(6)
        ]
        header = [*SCHEMAS["rate_exports"].names, *extra_columns]
        pd.DataFrame(lines, columns=header).to_csv(
            tmp_path / "feed" / f"{name}.csv", index=False
        )
    stream = ShiftVarianceStream(spark, str(tmp_path / "stream"))
    stream.start(FileFeed(str(tmp_path / "feed"), "csv")).awaitTermination()
    assert collect_sorted_rows(stream.result()) == [
        ("P1", "Day", 3, 100, 103, "Aligned")
    ]


def test_forecast_accuracy_matches_sql_after_restart(
    spark, odd_folder, tmp_path, stop_before_commit
):
    stream = ForecastAccuracyStream(spark, str(tmp_path / "stream"))
    stop_before_commit("totals", skipped=1)
    stop_and_resume(stream, make_three_batch_feed(tmp_path, "fact_forecast"))
    assert_matches_sql(
        stream.result(), load_sql_definition("forecast_accuracy"), odd_folder
    )


def test_quality_units_batch_replay_is_idempotent(
    spark, odd_folder, tmp_path, monkeypatch
):
    stream = QualityUnitsStream(spark, str(tmp_path / "stream"))
    feeds = [
        make_three_batch_feed(tmp_path, name)
        for name in ("fact_quality_events", "fact_event_status")
    ]
    original_merge = stream.days.merge

    def fail_after_second_merge(changes, combine, batch):
        original_merge(changes, combine, batch)
        if batch.number == 1:
            raise InterruptedError("stopped before the stream's own commit")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stream's own commit"
    ):
        patch.setattr(stream.days, "merge", fail_after_second_merge)
        stream.start(*feeds).awaitTermination()
    stream.start(*feeds).awaitTermination()

    expected = approved_quality_units(spark, odd_folder).drop("week_number", "year")
    assert collect_sorted_rows(
        stream.result().drop("event_rows")
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("stopped_table", ["days", "ledger"])
def test_quality_units_recover_from_failure_before_commit(
    spark, odd_folder, tmp_path, stop_before_commit, stopped_table
):
    stream = QualityUnitsStream(spark, str(tmp_path / "stream"))
    stop_before_commit(stopped_table, skipped=1)
    stop_and_resume(
        stream,
        *(
            make_three_batch_feed(tmp_path, name)
            for name in ("fact_quality_events", "fact_event_status")
        ),
    )
    expected = approved_quality_units(spark, odd_folder).drop("week_number", "year")
    assert collect_sorted_rows(
        stream.result().drop("event_rows")
    ) == collect_sorted_rows(expected)


def test_daily_candles_recover_from_failure_between_hourly_and_daily_commits(
    spark, odd_folder, tmp_path, stop_before_commit
):
    stream = DailyCandleStream(spark, str(tmp_path / "stream"))
    stop_before_commit("days", skipped=2)
    stop_and_resume(stream, make_three_batch_feed(tmp_path, "price_responses"))
    hourly_df = latest_candles(
        explode_candles(
            decode_responses(read_table(spark, odd_folder, "price_responses"))
        )
    )
    assert collect_sorted_rows(stream.result()) == collect_sorted_rows(
        aggregate_daily_candles(hourly_df)
    )


def test_revised_candle_can_lower_daily_high(spark, tmp_path):
    stream = DailyCandleStream(spark, str(tmp_path / "stream"))
    feed = FileFeed(str(tmp_path / "feed"))
    first_hour = datetime(2026, 2, 2, 9)
    second_hour = datetime(2026, 2, 2, 10)
    # Synthetic responses: two hourly candles, a revision of the second, and a truncated payload.
    for response_id, body in enumerate(
        [
            payload(candle(first_hour, "5"), candle(second_hour, "90")),
            payload(candle(second_hour, "7")),
            "{",
        ]
    ):
        response = {
            "response_id": response_id,
            "symbol": "eth",
            "currency": "GBP",
            "fetched_at": second_hour,
            "payload": body,
        }
        save_table(
            tmp_path / "feed" / f"{response_id}.parquet", "price_responses", [response]
        )
        stream.start(feed).awaitTermination()
    assert collect_sorted_rows(stream.result()) == [
        ("ETHGBP", date(2026, 2, 2), 5, 7, 5, 7, 5, 2)
    ]
    assert collect_sorted_rows(
        stream.store.quarantine.read().select("response_id")
    ) == [(2,)]
