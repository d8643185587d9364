-- Completed years at 2025-07-19 and minor flag for every child row.
WITH c AS (
  SELECT id, CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS bd FROM child
)
SELECT id, bd AS birth_date, date_part('year', age(DATE '2025-07-19', bd))::INT AS age_years,
       date_part('year', age(DATE '2025-07-19', bd)) < 18 AS is_minor
FROM c
