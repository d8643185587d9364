-- Per known guardian and registration month: enrolments and exact fees.
WITH g AS (SELECT DISTINCT id AS student_id, parent_id FROM student
           WHERE id IS NOT NULL AND parent_id IS NOT NULL),
e AS (SELECT DISTINCT * FROM student_course WHERE registered_at IS NOT NULL)
SELECT g.parent_id, date_trunc('month', e.registered_at)::DATE AS month, count(*)::BIGINT AS enrolments,
       sum(c.cost::DECIMAL(14, 2))::DOUBLE AS fees
FROM e JOIN course c ON c.id = e.course_id JOIN g ON g.student_id = e.student_id
GROUP BY 1, 2
