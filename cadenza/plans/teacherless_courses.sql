-- Courses with enrolments but no known teacher.
WITH e AS (SELECT DISTINCT * FROM student_course),
n AS (SELECT course_id, count(*)::BIGINT AS enrolled FROM e WHERE course_id IS NOT NULL GROUP BY course_id),
t AS (SELECT DISTINCT course_id FROM teacher_course
      WHERE course_id IS NOT NULL AND teacher_id IN (SELECT id FROM users WHERE id IS NOT NULL))
SELECT c.id AS course_id, c.name, n.enrolled
FROM course c JOIN n ON n.course_id = c.id
WHERE c.id NOT IN (SELECT course_id FROM t)
