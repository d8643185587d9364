-- Each enrolment's age at registration against its course's band.
WITH e AS (SELECT DISTINCT * FROM student_course WHERE course_id IN (SELECT id FROM course)),
sl AS (SELECT id, min(child_id) AS child_id FROM student WHERE id IS NOT NULL GROUP BY id),
bd AS (
  SELECT id, min(CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END) AS bd
  FROM child WHERE id IS NOT NULL GROUP BY id
),
b AS (
  SELECT id AS course_id,
         CASE WHEN regexp_matches(name, '([0-9]+)-([0-9]+) años')
              THEN TRY_CAST(regexp_extract(name, '([0-9]+)-([0-9]+) años', 1) AS INT) END AS lo,
         CASE WHEN regexp_matches(name, '([0-9]+)-([0-9]+) años')
              THEN TRY_CAST(regexp_extract(name, '([0-9]+)-([0-9]+) años', 2) AS INT) END AS hi
  FROM course
),
a AS (
  SELECT e.id AS enrolment_id, e.course_id,
         date_part('year', age(e.registered_at, bd.bd))::INT AS age_years, b.lo, b.hi
  FROM e LEFT JOIN sl ON sl.id = e.student_id LEFT JOIN bd ON bd.id = sl.child_id
  LEFT JOIN b ON b.course_id = e.course_id
),
bands AS (SELECT DISTINCT lo, hi FROM b WHERE lo IS NOT NULL)
SELECT enrolment_id, course_id, age_years, lo AS band_lo, hi AS band_hi,
       CASE WHEN lo IS NULL THEN 'unbanded' WHEN age_years IS NULL THEN 'unknown'
            WHEN age_years < lo THEN 'below' WHEN age_years > hi THEN 'above' ELSE 'within' END AS fit,
       coalesce((SELECT list(DISTINCT x.lo || '-' || x.hi ORDER BY x.lo || '-' || x.hi) FROM bands x
                 WHERE a.age_years BETWEEN x.lo AND x.hi), []::VARCHAR[]) AS fitting_bands
FROM a
