-- Each enrolment row with the row-local rules it breaks (no repeated-id rule).
WITH r AS (
  SELECT sc.id,
    list_sort(list_distinct(list_filter([
      CASE WHEN sc.id IS NULL OR sc.modality IS NULL OR sc.language IS NULL THEN 'not_null' END,
      CASE WHEN length(rtrim(sc.modality, ' ')) > 20 OR length(rtrim(sc.language, ' ')) > 20 THEN 'too_long' END,
      CASE WHEN sc.id IS NULL THEN 'null_key' END,
      CASE WHEN (sc.student_id IS NOT NULL AND sc.student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL))
             OR (sc.course_id IS NOT NULL AND sc.course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))
           THEN 'missing_parent' END
    ], lambda x: x IS NOT NULL))) AS rules
  FROM student_course sc
)
SELECT id, len(rules) = 0 AS accepted, rules FROM r
