-- Student-course pairs enrolled under two or more ids.
SELECT student_id, course_id, count(DISTINCT id)::BIGINT AS enrolments,
       list(DISTINCT id ORDER BY id) AS enrolment_ids
FROM student_course WHERE student_id IS NOT NULL AND course_id IS NOT NULL
GROUP BY student_id, course_id HAVING count(DISTINCT id) >= 2
