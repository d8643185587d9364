-- Each student's courses in registration order, first and last dates.
WITH e AS (SELECT DISTINCT * FROM student_course WHERE student_id IS NOT NULL)
SELECT student_id,
       list(course_id ORDER BY registered_at NULLS LAST, id NULLS LAST, course_id NULLS LAST) AS course_ids,
       min(registered_at) AS first_date, max(registered_at) AS last_date, count(*)::BIGINT AS enrolments
FROM e GROUP BY student_id
