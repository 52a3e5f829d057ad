WITH sales AS (
    SELECT *
    FROM lineitem
    LEFT JOIN part ON l_partkey = p_partkey
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
), labelled AS (
    SELECT strftime(l_shipdate, '%Y') AS year, monthname(l_shipdate) AS month, strftime(l_shipdate, '%Y-%m-%d') AS date,
           r_name AS country, p_name AS product, if(r_name = 'EUROPE', n_name, NULL) AS state,
           if(p_type = 'ECONOMY', p_brand, NULL) AS sub_category
    FROM sales
), filtered AS (
    SELECT count(*) FILTER (r_name IN ('AMERICA', 'EUROPE')) AS two_countries,
           count(*) FILTER (r_name = 'AMERICA' AND p_brand = 'Brand#2') AS country_and_sub_category,
           count(*) FILTER (l_shipdate >= '1998-05-01' AND l_shipdate < '1998-08-01') AS early_summer
    FROM sales
)
SELECT breakdown, label, count(*) AS sale_count, count(*) / sum(count(*)) OVER (PARTITION BY breakdown) AS share
FROM (UNPIVOT labelled ON COLUMNS(*) INTO NAME breakdown VALUE label)
GROUP BY breakdown, label
QUALIFY breakdown <> 'product' OR row_number() OVER (PARTITION BY breakdown ORDER BY sale_count DESC, label) <= 10
UNION ALL
SELECT 'filter', *, NULL FROM (UNPIVOT filtered ON COLUMNS(*))
