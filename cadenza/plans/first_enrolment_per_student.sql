-- Each student's earliest enrolment.
SELECT student_id, id AS enrolment_id, course_id, registered_at FROM (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY registered_at NULLS LAST, id,
                               course_id NULLS LAST) AS rn
  FROM student_course WHERE student_id IS NOT NULL
) WHERE rn = 1
