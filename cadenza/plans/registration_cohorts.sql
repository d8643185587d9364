-- Monthly registration cohorts and their 30- and 90-day enrolment conversion.
WITH s AS (SELECT id, min(register_date) AS rd FROM student
           WHERE id IS NOT NULL AND register_date IS NOT NULL GROUP BY id),
c AS (
  SELECT s.id, s.rd,
         EXISTS (SELECT 1 FROM student_course sc WHERE sc.student_id = s.id
                 AND sc.registered_at BETWEEN s.rd AND s.rd + INTERVAL 30 DAY) AS c30,
         EXISTS (SELECT 1 FROM student_course sc WHERE sc.student_id = s.id
                 AND sc.registered_at BETWEEN s.rd AND s.rd + INTERVAL 90 DAY) AS c90
  FROM s
)
SELECT date_trunc('month', rd)::DATE AS cohort, count(*)::BIGINT AS students,
       count(*) FILTER (WHERE c30)::BIGINT AS enrolled_30, count(*) FILTER (WHERE c90)::BIGINT AS enrolled_90,
       (count(*) FILTER (WHERE c90))::DOUBLE / count(*) AS share_90
FROM c GROUP BY 1
