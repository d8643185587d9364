-- Per guardian (NULL included): students, enrolments and exact fees.
WITH g AS (SELECT DISTINCT id AS student_id, parent_id FROM student),
e AS (SELECT DISTINCT * FROM student_course),
eg AS (
  SELECT g.parent_id, c.cost FROM e
  LEFT JOIN g ON g.student_id = e.student_id
  LEFT JOIN course c ON c.id = e.course_id
),
b AS (SELECT parent_id, count(*) AS enrolments, sum(cost::DECIMAL(14, 2)) AS fees FROM eg GROUP BY parent_id),
s AS (SELECT parent_id, count(DISTINCT student_id) AS students FROM g GROUP BY parent_id)
SELECT coalesce(s.parent_id, b.parent_id) AS parent_id,
       coalesce(s.students, 0)::BIGINT AS students,
       coalesce(b.enrolments, 0)::BIGINT AS enrolments,
       coalesce(b.fees, 0)::DOUBLE AS fees
FROM s FULL JOIN b ON s.parent_id IS NOT DISTINCT FROM b.parent_id
