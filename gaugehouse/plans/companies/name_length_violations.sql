SELECT row_id, column_name, if(length(offending_value) < 8, 'too_short', 'too_long') AS rule, offending_value,
       length(offending_value)::INT AS name_length
FROM companies UNPIVOT (offending_value FOR column_name IN (company, city))
WHERE name_length NOT BETWEEN 8 AND 15
