-- Students of each first-enrolment month active again N months later.
WITH a AS (SELECT DISTINCT student_id, date_trunc('month', registered_at)::DATE AS month
           FROM student_course WHERE student_id IS NOT NULL AND registered_at IS NOT NULL),
f AS (SELECT student_id, min(month) AS cohort FROM a GROUP BY student_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort),
c AS (SELECT f.cohort, (date_diff('month', f.cohort, a.month))::INT AS months_since, count(*) AS students
      FROM a JOIN f USING (student_id) GROUP BY 1, 2)
SELECT c.cohort, c.months_since, c.students::BIGINT AS students, s.cohort_size::BIGINT AS cohort_size,
       c.students / s.cohort_size AS share
FROM c JOIN s USING (cohort)
