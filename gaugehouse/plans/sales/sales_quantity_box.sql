WITH observations AS (SELECT 1 AS box, l_quantity AS value FROM lineitem)
SELECT * EXCLUDE box FROM ${box_figures}
