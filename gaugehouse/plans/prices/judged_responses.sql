-- Every response with its candle list and, if it is unusable, the reason.
WITH parsed AS (
    SELECT *, try_cast(payload AS JSON) AS body FROM price_responses
), located AS (
    SELECT *, list_filter(json_keys(body, '$.result'), lambda name: name <> 'last')[1] AS market,
           json_extract(body, '/result/' || replace(replace(market, '~', '~0'), '/', '~1')) AS listed,
           json_extract(listed, '$[*]') AS candles
    FROM parsed
)
SELECT *, CASE
    WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
    WHEN json_array_length(body, '$.error') > 0 THEN 'api_error'
    WHEN market IS NULL THEN 'no_data'
    WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' OR len(candles) > len(list_filter(candles, lambda candle:
        json_array_length(candle) = 8
        AND regexp_full_match(candle ->> 0, '-?[0-9]+')
        AND len([field FOR field IN [1, 2, 3, 4, 6]
                 IF regexp_full_match(candle ->> field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')]) = 5
    )) THEN 'bad_candle'
END AS reason
FROM located
