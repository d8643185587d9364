-- One row per course with its sorted distinct known teachers.
WITH t AS (
  SELECT DISTINCT course_id, teacher_id FROM teacher_course
  WHERE course_id IS NOT NULL AND teacher_id IN (SELECT id FROM users WHERE id IS NOT NULL)
), g AS (
  SELECT course_id, list(teacher_id ORDER BY teacher_id) AS ids FROM t GROUP BY course_id
)
SELECT c.id AS course_id, c.name AS course_name,
       coalesce(g.ids, []::BIGINT[]) AS teacher_ids,
       coalesce(len(g.ids), 0)::INT AS n_teachers
FROM course c LEFT JOIN g ON g.course_id = c.id
