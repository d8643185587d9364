-- NULL ids and ids shared by several rows; every row of a group.
SELECT 'roles' AS table_name, 'null_key' AS rule, 'id' AS column_name, NULL::VARCHAR AS row_key FROM roles WHERE id IS NULL
UNION ALL
SELECT 'roles' AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM roles WHERE id IN (SELECT id FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'course' AS table_name, 'null_key' AS rule, 'id' AS column_name, NULL::VARCHAR AS row_key FROM course WHERE id IS NULL
UNION ALL
SELECT 'course' AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM course WHERE id IN (SELECT id FROM course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'child' AS table_name, 'null_key' AS rule, 'id' AS column_name, NULL::VARCHAR AS row_key FROM child WHERE id IS NULL
UNION ALL
SELECT 'child' AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM child WHERE id IN (SELECT id FROM child WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'address' AS table_name, 'null_key' AS rule, 'id' AS column_name, NULL::VARCHAR AS row_key FROM address WHERE id IS NULL
UNION ALL
SELECT 'address' AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE id IN (SELECT id FROM address WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'users' AS table_name, 'null_key' AS rule, 'id' AS column_name, NULL::VARCHAR AS row_key FROM users WHERE id IS NULL
UNION ALL
SELECT 'users' AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'student' AS table_name, 'null_key' AS rule, 'id' AS column_name, NULL::VARCHAR AS row_key FROM student WHERE id IS NULL
UNION ALL
SELECT 'student' AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student WHERE id IN (SELECT id FROM student WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'teacher_course' AS table_name, 'null_key' AS rule, 'id' AS column_name, NULL::VARCHAR AS row_key FROM teacher_course WHERE id IS NULL
UNION ALL
SELECT 'teacher_course' AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM teacher_course WHERE id IN (SELECT id FROM teacher_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL
SELECT 'student_course' AS table_name, 'null_key' AS rule, 'id' AS column_name, NULL::VARCHAR AS row_key FROM student_course WHERE id IS NULL
UNION ALL
SELECT 'student_course' AS table_name, 'duplicate_key' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student_course WHERE id IN (SELECT id FROM student_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
