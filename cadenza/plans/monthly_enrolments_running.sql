-- Monthly enrolments (zero-filled) with running total and 3-month mean.
WITH e AS (SELECT DISTINCT * FROM student_course WHERE registered_at IS NOT NULL),
n AS (SELECT date_trunc('month', registered_at)::DATE AS month, count(*) AS k FROM e GROUP BY 1),
m AS (SELECT unnest(generate_series((SELECT min(month) FROM n), (SELECT max(month) FROM n), INTERVAL 1 MONTH))::DATE AS month),
f AS (SELECT m.month, coalesce(n.k, 0)::BIGINT AS enrolments FROM m LEFT JOIN n USING (month))
SELECT month, enrolments,
       sum(enrolments) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_total,
       sum(enrolments) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) / 3.0 AS moving_avg_3
FROM f
