-- Consecutive serials over all enrolment rows in the stated order.
SELECT row_number() OVER (ORDER BY registered_at NULLS LAST, student_id NULLS LAST, course_id NULLS LAST,
                          id NULLS LAST, modality NULLS LAST, language NULLS LAST)::BIGINT AS serial,
       id, student_id, course_id, registered_at
FROM student_course
