-- Distinct registrations of minors whose guardian is NULL or unknown.
WITH s AS (SELECT DISTINCT * FROM student),
bd AS (
  SELECT id, min(CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END) AS bd
  FROM child WHERE id IS NOT NULL GROUP BY id
),
a AS (
  SELECT s.id AS student_id, s.child_id, date_part('year', age(s.register_date, bd.bd))::INT AS age_years,
         s.parent_id
  FROM s LEFT JOIN bd ON bd.id = s.child_id
  WHERE s.parent_id IS NULL OR s.parent_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
)
SELECT * FROM a WHERE age_years < 18
