-- Outcome of appending the whole enrolment table as one batch to an empty store.
WITH v AS (
  SELECT (id IS NULL OR modality IS NULL OR language IS NULL
          OR coalesce(length(rtrim(modality, ' ')) > 20, false)
          OR coalesce(length(rtrim(language, ' ')) > 20, false)
          OR coalesce(id IN (SELECT id FROM student_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)
          OR (student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL))
          OR (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))) AS bad
  FROM student_course
),
c AS (SELECT count(*)::BIGINT AS n, count(*) FILTER (WHERE bad)::BIGINT AS bad FROM v)
SELECT CASE WHEN bad > 0 THEN 'rejected' ELSE 'appended' END AS status, n AS rows_in_batch,
       bad AS violating_rows, CASE WHEN bad > 0 THEN 0 ELSE n END::BIGINT AS rows_written,
       CASE WHEN bad > 0 THEN 0 ELSE n END::BIGINT AS rows_in_target
FROM c
