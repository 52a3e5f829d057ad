-- The exported lines with their times parsed, and their rates in whole billionths so that sums are exact.
SELECT *,
       if(regexp_full_match(COLUMNS('^(day|interval_start|interval_end)_(?:text|local)$'),
                            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z?'),
          try_cast(COLUMNS('^(day|interval_start|interval_end)_(?:text|local)$') AS TIMESTAMP), NULL) AS "\1_at",
       if(regexp_full_match(COLUMNS('^(.*)_rate$'), ' *[+-]?\d+(\.\d+)? *'),
          (try_cast(COLUMNS('^(.*)_rate$') AS DECIMAL(27, 9)) * 1000000000)::HUGEINT, NULL) AS "\1_exact"
FROM rate_exports
