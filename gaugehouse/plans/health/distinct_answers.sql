-- The census with unknown answers as null and without copies.
SELECT DISTINCT * REPLACE (
           nullif(sex, '?') AS sex, nullif(race, '?') AS race, nullif(education, '?') AS education,
           nullif(occupation, '?') AS occupation, nullif(native_country, '?') AS native_country,
           nullif(salary, '?') AS salary
       ),
       if(salary = '>50K', 1, 0) AS rich
FROM health_survey
