-- Enrolments and exact fees per course and month of registration.
WITH e AS (SELECT DISTINCT * FROM student_course WHERE registered_at IS NOT NULL)
SELECT e.course_id, date_trunc('month', e.registered_at)::DATE AS month, count(*)::BIGINT AS enrolments,
       (count(*) * any_value(c.cost)::DECIMAL(14, 2))::DOUBLE AS fees
FROM e JOIN course c ON c.id = e.course_id
GROUP BY 1, 2
