-- Raw birth dates that are not an exact yyyy-MM-dd calendar date.
SELECT 'child' AS table_name, 'birth_date' AS column_name, 'bad_type' AS rule, CAST(id AS VARCHAR) AS row_key
FROM child
WHERE birth_date IS NOT NULL
  AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL)
