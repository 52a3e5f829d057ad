SELECT native_country, count(*) AS people, sum(rich)::BIGINT AS high_earners, nullif(100 * avg(rich), 0) AS share_pct
FROM ${distinct_answers}
WHERE native_country IS NOT NULL
GROUP BY ALL
