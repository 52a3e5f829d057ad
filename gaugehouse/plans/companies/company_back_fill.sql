WITH filled AS (
    SELECT first_value(COLUMNS(*) IGNORE NULLS) OVER (ORDER BY row_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    FROM companies
)
SELECT * FROM filled WHERE row_id NOT IN (SELECT row_id FROM companies WHERE COLUMNS(*) IS NOT NULL)
