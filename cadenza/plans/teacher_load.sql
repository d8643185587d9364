-- Per known teacher: known courses and distinct enrolments in them.
WITH tc AS (
  SELECT DISTINCT teacher_id, course_id FROM teacher_course
  WHERE teacher_id IN (SELECT id FROM users WHERE id IS NOT NULL)
),
teachers AS (SELECT DISTINCT teacher_id FROM tc),
known AS (SELECT DISTINCT teacher_id, course_id FROM tc WHERE course_id IN (SELECT id FROM course)),
e AS (SELECT DISTINCT * FROM student_course),
n AS (SELECT course_id, count(*) AS enrolled FROM e WHERE course_id IS NOT NULL GROUP BY course_id)
SELECT t.teacher_id,
       (SELECT count(*) FROM known k WHERE k.teacher_id = t.teacher_id)::BIGINT AS courses,
       coalesce((SELECT sum(coalesce(n.enrolled, 0)) FROM known k LEFT JOIN n ON n.course_id = k.course_id
                 WHERE k.teacher_id = t.teacher_id), 0)::BIGINT AS enrolments
FROM teachers t
