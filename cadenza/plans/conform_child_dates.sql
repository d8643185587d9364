-- Raw birth dates coerced strictly to dates, with validity.
WITH c AS (
  SELECT id, name, birth_date AS birth_date_text,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS birth_date
  FROM child
)
SELECT id, name, birth_date_text, birth_date,
       CASE WHEN birth_date_text IS NULL THEN NULL ELSE birth_date IS NOT NULL END AS valid
FROM c
