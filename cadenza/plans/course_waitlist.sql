-- Admits each course's queue one by one: an enrolment takes the place after the
-- one before it, or the first place of its own month if that is later.
WITH RECURSIVE q AS (
  SELECT e.course_id, greatest(c.capacity, 0)::BIGINT AS c, e.id AS enrolment_id,
         date_trunc('month', e.registered_at)::DATE AS month,
         12 * year(e.registered_at) + month(e.registered_at) AS m,
         row_number() OVER (PARTITION BY e.course_id ORDER BY e.registered_at, e.id NULLS LAST,
           e.student_id NULLS LAST, e.modality NULLS LAST, e.language NULLS LAST) AS position
  FROM (SELECT DISTINCT * FROM student_course WHERE registered_at IS NOT NULL) e
  JOIN course c ON c.id = e.course_id
), admitted AS (
  SELECT *, m * c AS place FROM q WHERE position = 1
  UNION ALL
  SELECT q.*, greatest(q.m * q.c, a.place + 1)
  FROM admitted a JOIN q ON q.course_id = a.course_id AND q.position = a.position + 1
)
SELECT course_id, position, enrolment_id, month,
       CASE WHEN c > 0 THEN place // c - m END AS months_waited,
       CASE WHEN c > 0 THEN place % c + 1 END AS seat
FROM admitted WHERE c = 0 OR place // c > m
