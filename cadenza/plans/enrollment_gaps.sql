-- Learners never registered and students without enrolments.
SELECT DISTINCT 'never_registered' AS kind, id FROM child
WHERE id IS NOT NULL AND id NOT IN (SELECT child_id FROM student WHERE child_id IS NOT NULL)
UNION ALL
SELECT DISTINCT 'no_course' AS kind, id FROM student
WHERE id IS NOT NULL AND id NOT IN (SELECT student_id FROM student_course WHERE student_id IS NOT NULL)
