-- Non-null references naming no parent row.
SELECT 'users' AS table_name, 'missing_parent' AS rule, 'role_id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles WHERE id IS NOT NULL)
UNION ALL
SELECT 'child_address' AS table_name, 'missing_parent' AS rule, 'address_id' AS column_name, coalesce(CAST(address_id AS VARCHAR), '') || ':' || coalesce(CAST(child_id AS VARCHAR), '') AS row_key FROM child_address WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM address WHERE id IS NOT NULL)
UNION ALL
SELECT 'child_address' AS table_name, 'missing_parent' AS rule, 'child_id' AS column_name, coalesce(CAST(address_id AS VARCHAR), '') || ':' || coalesce(CAST(child_id AS VARCHAR), '') AS row_key FROM child_address WHERE child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child WHERE id IS NOT NULL)
UNION ALL
SELECT 'student' AS table_name, 'missing_parent' AS rule, 'child_id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student WHERE child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child WHERE id IS NOT NULL)
UNION ALL
SELECT 'student' AS table_name, 'missing_parent' AS rule, 'parent_id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'teacher_course' AS table_name, 'missing_parent' AS rule, 'teacher_id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM teacher_course WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL)
UNION ALL
SELECT 'teacher_course' AS table_name, 'missing_parent' AS rule, 'course_id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM teacher_course WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL)
UNION ALL
SELECT 'student_course' AS table_name, 'missing_parent' AS rule, 'student_id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student_course WHERE student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL)
UNION ALL
SELECT 'student_course' AS table_name, 'missing_parent' AS rule, 'course_id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student_course WHERE course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL)
