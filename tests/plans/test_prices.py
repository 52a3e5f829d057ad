from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.plans.prices import history
from gaugehouse.plans.prices.store import CandleStore
from gaugehouse.sources.tables import Warehouse
from tests.odd_tables import candle, generate_edge_case_tables, payload
from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    save_table,
    save_warehouse,
)


def test_history_is_partitioned_by_pair_and_limited_to_lookback_window(spark, tmp_path):
    before_window = datetime(2026, 2, 23, 0)
    window_start = datetime(2026, 2, 23, 1)
    response = {
        "fetched_at": window_start,
        "payload": payload(candle(before_window), candle(window_start)),
    }
    requests = enumerate(product(["btc", "eth"], ["USD", "GBP"]))
    responses = [
        {**response, "response_id": n, "symbol": symbol, "currency": currency}
        for n, (symbol, currency) in requests
    ]
    warehouse = Warehouse(spark, save_warehouse(tmp_path, price_responses=responses))

    report = history.publish_price_history(
        warehouse, str(tmp_path / "out"), datetime(2026, 2, 24, 1), days=1
    )
    partition_dirs = sorted(
        path.name for path in Path(report.path("candles")).glob("pair=*")
    )
    assert partition_dirs == [
        "pair=ETHGBP",
        "pair=ETHUSD",
        "pair=XBTGBP",
        "pair=XBTUSD",
    ]
    assert (
        collect_sorted_rows(report.table("candles").select("close_time"))
        == [(window_start,)] * 4
    )


def test_store_recovers_from_interruption_and_deduplicates_responses(
    spark, odd_folder, tmp_path, stop_before_commit
):
    records = generate_edge_case_tables()["price_responses"]
    for batch_index, batch in enumerate([records[:30], records[20:], records[:10]]):
        save_table(
            tmp_path / "landing" / f"batch-{batch_index}.parquet",
            "price_responses",
            batch,
        )
    store = CandleStore(spark, str(tmp_path / "store"))

    stop_before_commit("hourly", skipped=1)
    with pytest.raises(InterruptedError):
        store.merge_landed(str(tmp_path / "landing"))
    store.merge_landed(str(tmp_path / "landing"))

    assert_matches_sql(
        store.candles(), load_sql_definition("latest_candles"), odd_folder
    )
    rejects_df = store.quarantine.read().select("response_id", "reason", "first_error")
    assert_matches_sql(
        rejects_df, load_sql_definition("price_response_rejects"), odd_folder
    )
