WITH sales AS (
    SELECT l_orderkey, l_linenumber, r_name AS country, p_type AS category, p_brand AS sub_category,
           l_quantity AS quantity, p_retailprice AS unit_cost,
           l_extendedprice * (1 - l_discount) / nullif(l_quantity, 0) AS unit_price,
           l_extendedprice * (1 - l_discount) - l_quantity * p_retailprice AS profit,
           if(year(l_shipdate) = 1998, month(l_shipdate), NULL) AS month
    FROM lineitem
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
), boxed AS (
    SELECT *, if(country IS NULL, NULL, quantile_cont(profit, [0.25, 0.5, 0.75]) OVER (PARTITION BY country)) AS c,
           if(month IS NULL, NULL, quantile_cont(profit, [0.25, 0.5, 0.75]) OVER (PARTITION BY month)) AS m
    FROM sales
)
SELECT * EXCLUDE (month, c, m),
       CASE WHEN profit < c[1] - 1.5 * (c[3] - c[1]) THEN 0 WHEN profit > c[3] + 1.5 * (c[3] - c[1]) THEN 5
            ELSE 1 + (c[1] < profit)::INT + (c[2] < profit)::INT + (c[3] < profit)::INT END AS country_band,
       CASE WHEN profit < m[1] - 1.5 * (m[3] - m[1]) THEN 0 WHEN profit > m[3] + 1.5 * (m[3] - m[1]) THEN 5
            ELSE 1 + (m[1] < profit)::INT + (m[2] < profit)::INT + (m[3] < profit)::INT END AS month_band
FROM boxed
