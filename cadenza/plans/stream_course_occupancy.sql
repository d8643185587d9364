-- Distinct enrolments per course with capacity and excess.
WITH e AS (SELECT DISTINCT * FROM student_course),
n AS (SELECT course_id, count(*) AS enrolled FROM e WHERE course_id IS NOT NULL GROUP BY course_id)
SELECT c.id AS course_id, c.capacity, coalesce(n.enrolled, 0)::BIGINT AS enrolled,
       greatest(coalesce(n.enrolled, 0) - c.capacity, 0)::BIGINT AS over_by
FROM course c LEFT JOIN n ON n.course_id = c.id
