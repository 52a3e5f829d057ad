WITH observations AS (
    SELECT {breakdown: 'nation', label: n_name} AS box, l_extendedprice + 50 AS value
    FROM lineitem
    JOIN orders ON l_orderkey = o_orderkey
    JOIN customer ON o_custkey = c_custkey
    JOIN nation ON c_nationkey = n_nationkey
    UNION ALL
    SELECT {breakdown: 'month_1998', label: monthname(l_shipdate)}, l_extendedprice + 50
    FROM lineitem
    WHERE year(l_shipdate) = 1998
)
SELECT box.*, * EXCLUDE (box, mean) FROM ${box_figures}
