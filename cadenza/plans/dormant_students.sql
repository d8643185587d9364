-- Students without an enrolment registered in the year up to 2025-12-31.
WITH s AS (SELECT DISTINCT id FROM student WHERE id IS NOT NULL)
SELECT s.id AS student_id,
       (SELECT max(registered_at) FROM student_course sc
        WHERE sc.student_id = s.id AND sc.registered_at <= DATE '2025-12-31') AS last_enrolment
FROM s
WHERE NOT EXISTS (SELECT 1 FROM student_course sc WHERE sc.student_id = s.id
                  AND sc.registered_at BETWEEN DATE '2025-12-31' - INTERVAL 365 DAY AND DATE '2025-12-31')
