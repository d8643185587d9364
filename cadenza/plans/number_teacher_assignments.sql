-- Distinct teacher-course pairs numbered by teacher, then course.
SELECT row_number() OVER (ORDER BY teacher_id, course_id)::BIGINT AS assignment_id, teacher_id, course_id
FROM (SELECT DISTINCT teacher_id, course_id FROM teacher_course
      WHERE teacher_id IS NOT NULL AND course_id IS NOT NULL)
