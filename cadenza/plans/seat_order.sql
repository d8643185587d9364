-- Seats per course in registration order, flagged past capacity.
WITH e AS (SELECT DISTINCT * FROM student_course WHERE course_id IN (SELECT id FROM course))
SELECT e.course_id,
       row_number() OVER (PARTITION BY e.course_id ORDER BY e.registered_at NULLS LAST, e.id NULLS LAST,
                          e.student_id NULLS LAST, e.modality NULLS LAST, e.language NULLS LAST)::BIGINT AS seat,
       e.id AS enrolment_id, e.student_id, e.registered_at,
       row_number() OVER (PARTITION BY e.course_id ORDER BY e.registered_at NULLS LAST, e.id NULLS LAST,
                          e.student_id NULLS LAST, e.modality NULLS LAST, e.language NULLS LAST) > c.capacity
         AS over_capacity
FROM e JOIN course c ON c.id = e.course_id
