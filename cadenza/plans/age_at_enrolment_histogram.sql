-- Enrolments per learner age at registration, NULL age included.
WITH e AS (SELECT DISTINCT * FROM student_course),
sl AS (SELECT id, min(child_id) AS child_id FROM student WHERE id IS NOT NULL GROUP BY id),
bd AS (
  SELECT id, min(CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END) AS bd
  FROM child WHERE id IS NOT NULL GROUP BY id
),
a AS (SELECT date_part('year', age(e.registered_at, bd.bd))::INT AS age_years
      FROM e LEFT JOIN sl ON sl.id = e.student_id LEFT JOIN bd ON bd.id = sl.child_id)
SELECT age_years, count(*)::BIGINT AS enrolments, age_years < 18 AS minors FROM a GROUP BY age_years
