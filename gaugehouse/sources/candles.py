"""Decode stored price API responses into hourly candles.

A response looks like ``{"error": [], "result": {"<market>": [[time, open, high, low, close, vwap, volume, count], ...],
"last": time}}``. Decoding works row by row inside the JVM, so it also supports streaming DataFrames.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    forall,
    from_json,
    get,
    lit,
    map_entries,
    posexplode,
    schema_of_variant,
    try_variant_get,
    upper,
    when,
    xxhash64,
)

from gaugehouse.functions.dates import from_epoch_seconds
from gaugehouse.functions.expressions import ColumnOrName, column, first_match, lookup
from gaugehouse.functions.text import concat_text
from gaugehouse.operators.reshape import with_columns_no_pushdown

# Symbols that have a different name in the price API.
SYMBOL_ALIASES = {"BTC": "XBT"}

# Candle fields, in the order the API returns them.
CANDLE_FIELDS = (
    "time",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "vwap",
    "volume",
    "count",
)
MEASURES = ("open_price", "high_price", "low_price", "close_price", "volume")

_CURSOR_KEY = "last"

# A timestamp is a signed 64-bit count of microseconds. Any number of seconds with up to 12 digits fits.
_MAX_EPOCH_SECONDS = 2**63 // 10**6
_SAFE_EPOCH_PATTERN = r"-?[0-9]{1,12}"

# Matches a number in JSON or API format.
_NUMBER_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"

_ENVELOPE_SCHEMA = (
    "array<struct<error: variant, result: map<string, string>, _seal: bigint>>"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def market_pair(
    symbol: ColumnOrName,
    currency: ColumnOrName,
    aliases: Mapping[str, str] = SYMBOL_ALIASES,
) -> Column:
    """Build the API pair name from a case-insensitive symbol and quote currency: ``btc``, ``USD`` -> ``XBTUSD``."""
    upper_symbol = upper(column(symbol))
    return concat(lookup(upper_symbol, aliases, default=upper_symbol), column(currency))


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode each response into a JSON array of ``candles``, or a rejection ``reason`` and ``first_error``.

    The reason is the first of ``unreadable``, ``api_error``, ``no_data`` and ``bad_candle`` that applies. Only
    rejected responses keep their ``payload``.
    """
    # Spark's parser ignores anything after the first JSON value. To detect trailing text, wrap the payload in an array
    # with a sentinel it cannot contain. The sentinel is the second element only if the payload is exactly one value.
    sentinel = xxhash64("payload")
    wrapped_payload = concat(
        lit("["), "payload", lit(',{"_seal":'), sentinel.cast("string"), lit("}]")
    )
    response = get("_envelope", 0)
    markets = F.filter(
        map_entries(response["result"]), lambda entry: entry["key"] != _CURSOR_KEY
    )
    parsed = (
        responses.withColumn(
            "_envelope",
            from_json(wrapped_payload, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS),
        )
        .withColumn("_market", get(markets, 0))
        .withColumn("_errors", try_variant_get(response["error"], "$", "array<string>"))
    )
    reason = first_match(
        [
            (
                response.isNull() | ~get("_envelope", 1)["_seal"].eqNullSafe(sentinel),
                "unreadable",
            ),
            (array_size("_errors") > 0, "api_error"),
            (col("_market").isNull(), "no_data"),
            (
                ~_is_candle_list(col("_market.value"))
                | _is_json_string(col("_market.key")),
                "bad_candle",
            ),
        ]
    )
    output_cols = {
        "reason": col("_reason"),
        "first_error": when(col("_reason") == "api_error", get("_errors", 0)),
        "payload": when(col("_reason").isNotNull(), col("payload")),
        "candles": when(col("_reason").isNull(), col("_market.value")),
    }
    validated = with_columns_no_pushdown(
        parsed.withColumn("_reason", reason), output_cols
    )
    return validated.select(
        "response_id", "symbol", "currency", "fetched_at", *output_cols
    )


def get_rejected_responses(decoded: DataFrame) -> DataFrame:
    """Return the responses that failed validation, with their payload and rejection reason."""
    return decoded.filter(col("reason").isNotNull()).drop("candles")


def explode_candles(decoded: DataFrame) -> DataFrame:
    """Explode valid responses into one row per candle, with its source ``response_id`` and ``list_position``."""
    with_pair = decoded.withColumn("pair", market_pair("symbol", "currency"))
    exploded = with_pair.select(
        "*", posexplode(_parse_list(col("candles"))).alias("list_position", "candle")
    )
    candle = col("candle")
    return exploded.select(
        "pair",
        from_epoch_seconds(_get_candle_field(candle, "time").cast("bigint")).alias(
            "close_time"
        ),
        *(
            _get_candle_field(candle, name).cast("double").alias(name)
            for name in MEASURES
        ),
        "fetched_at",
        "response_id",
        "list_position",
    )


def _get_candle_field(candle: Column, name: str) -> Column:
    return get(candle, CANDLE_FIELDS.index(name))


def _parse_list(candles_json: Column) -> Column:
    return from_json(candles_json, "array<array<string>>")


def _is_candle_list(candles_json: Column) -> Column:
    """Validate a candle array. A regex matches the API's standard format several times faster than parsing it."""
    fast_path_pattern = rf'\A\[(?:\[{_SAFE_EPOCH_PATTERN}(?:,"{_NUMBER_PATTERN}"){{6}}+,[0-9]++\],?+)*+\]\z'

    def is_valid_candle(candle: Column) -> Column:
        fields_text = concat_text(
            *(_get_candle_field(candle, name) for name in ("time", *MEASURES)),
            separator=" ",
        )
        in_range = (
            _get_candle_field(candle, "time")
            .try_cast("bigint")
            .between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
        )
        well_formed = fields_text.rlike(rf"\A-?[0-9]++(?: {_NUMBER_PATTERN}){{5}}\z")
        return (array_size(candle) == len(CANDLE_FIELDS)) & well_formed & in_range

    return (
        candles_json.rlike(fast_path_pattern)
        | forall(_parse_list(candles_json), is_valid_candle)
    ).eqNullSafe(True)


def _is_json_string(market: Column) -> Column:
    """Check if a market's value is a JSON string, which can resemble an array. Few payloads need the second parse."""
    variant_map = from_json("payload", "result map<string, variant>")["result"]
    return col("payload").rlike(r':\s*"') & (
        schema_of_variant(variant_map[market]) == "STRING"
    )
