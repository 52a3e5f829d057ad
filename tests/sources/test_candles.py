from datetime import datetime

from gaugehouse.functions.dates import to_epoch_seconds
from gaugehouse.sources.candles import decode_responses, explode_candles
from tests.odd_tables import candle, payload
from tests.support import make_table, collect_sorted_rows

HOUR = datetime(2026, 2, 25, 3)
VALID_CANDLE = candle(HOUR)

# Synthetic API payloads, many deliberately malformed, keyed by expected reject reason.
PAYLOADS_BY_REJECT_REASON = {
    None: [
        payload(),
        f" {payload(VALID_CANDLE)}\n",
        payload(VALID_CANDLE, error="x"),
        payload([*VALID_CANDLE[:5], None, 1, [2]]),
    ],
    "unreadable": [
        None,
        "",
        "null",
        "7",
        f"[{payload()}]",
        payload()[:-1],
        payload() + "]",
        payload() * 2,
        "{'a':1}",
    ],
    "api_error": [
        payload(VALID_CANDLE, error=["Busy", "Later"]),
        '{"result":5,"error":["Busy"]}',
    ],
    "no_data": [
        "{}",
        payload(result={"last": 1}),
        payload(result=[1]),
        payload(result='{"M":[]}'),
    ],
    "bad_candle": [
        payload(result={"M": None}),
        payload(result={"M": "[]"}),
        payload(result={"M": {}}),
        payload(result={"M": VALID_CANDLE}),
        payload(VALID_CANDLE, None),
        payload(VALID_CANDLE, VALID_CANDLE[:7]),
        payload([*VALID_CANDLE, 1]),
        payload([1.5, *VALID_CANDLE[1:]]),
        *(
            payload(VALID_CANDLE, candle(HOUR, price))
            for price in ("n/a", "NaN", "", None, "1 2", True)
        ),
    ],
}


def decode(spark, payloads, symbol="btc"):
    request = {"symbol": symbol, "currency": "USD", "fetched_at": HOUR}
    records = [
        {**request, "response_id": response_id, "payload": body}
        for response_id, body in enumerate(payloads)
    ]
    return decode_responses(make_table(spark, "price_responses", records))


def test_assigns_first_matching_reject_reason(spark):
    expected = [
        (body, reason)
        for reason, payloads in PAYLOADS_BY_REJECT_REASON.items()
        for body in payloads
    ]
    decoded = (
        decode(spark, [body for body, _ in expected]).orderBy("response_id").collect()
    )
    assert [
        (body, row.reason) for (body, _), row in zip(expected, decoded, strict=True)
    ] == expected
    assert [row.first_error for row in decoded] == [
        "Busy" if reason == "api_error" else None for _, reason in expected
    ]


def test_validates_every_candle_in_large_payload(spark):
    decoded = decode(
        spark,
        [
            payload(*[VALID_CANDLE] * 20_000),
            payload(*[VALID_CANDLE] * 20_000, VALID_CANDLE[:7]),
        ],
    )
    assert collect_sorted_rows(decoded.select("response_id", "reason")) == [
        (0, None),
        (1, "bad_candle"),
    ]
    assert explode_candles(decoded).count() == 20_000


def test_extracts_candles_from_first_market_unmodified(spark):
    decoded = decode(
        spark,
        [payload([VALID_CANDLE[0], "1", 2, "0.5", 0.00001, "9", "12345678.5", 3])],
        symbol="Btc",
    )
    assert collect_sorted_rows(explode_candles(decoded)) == [
        ("XBTUSD", HOUR, 1, 2, 0.5, 0.00001, 12345678.5, HOUR, 0, 0)
    ]


def test_accepts_full_timestamp_range(spark):
    valid_epochs = [100_000_000_000, 9_223_372_036_854, -9_223_372_036_854]
    decoded = decode(
        spark,
        [
            payload([epoch, *VALID_CANDLE[1:]])
            for epoch in [*valid_epochs, 9_223_372_036_855, 10**30]
        ],
    )
    assert collect_sorted_rows(decoded.select("response_id", "reason")) == [
        *enumerate([None] * 3 + ["bad_candle"] * 2)
    ]
    assert collect_sorted_rows(
        explode_candles(decoded).select("response_id", to_epoch_seconds("close_time"))
    ) == [*enumerate(valid_epochs)]
