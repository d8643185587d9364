-- Enrolments from a source without registered_at, filled with the load date.
SELECT id, student_id, course_id, modality, language, DATE '2025-07-19' AS registered_at
FROM student_course
