-- The winning candle of every pair and hour.
WITH listed AS (
    SELECT if(upper(symbol) = 'BTC', 'XBT', upper(symbol)) || currency AS pair, fetched_at, response_id,
           unnest(candles) AS candle, generate_subscripts(candles, 1) AS place
    FROM ${judged_responses}
    WHERE reason IS NULL
)
SELECT pair, make_timestamp((candle ->> 0)::BIGINT * 1000000) AS close_time,
       (candle ->> 1)::DOUBLE AS open_price, (candle ->> 2)::DOUBLE AS high_price, (candle ->> 3)::DOUBLE AS low_price,
       (candle ->> 4)::DOUBLE AS close_price, (candle ->> 6)::DOUBLE AS volume, fetched_at, response_id
FROM listed
QUALIFY row_number() OVER (PARTITION BY pair, close_time ORDER BY fetched_at DESC, response_id DESC, place DESC) = 1
