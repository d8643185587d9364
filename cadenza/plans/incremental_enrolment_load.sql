-- Monthly batches in month order (NULL dates last) with continuing serials.
SELECT date_trunc('month', registered_at)::DATE AS batch,
       row_number() OVER (ORDER BY registered_at NULLS LAST, student_id NULLS LAST, course_id NULLS LAST,
                          id NULLS LAST, modality NULLS LAST, language NULLS LAST)::BIGINT AS serial,
       id
FROM student_course
