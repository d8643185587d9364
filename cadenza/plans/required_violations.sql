-- NULLs in required columns, one row per row and column.
SELECT 'roles' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM roles WHERE id IS NULL
UNION ALL
SELECT 'roles' AS table_name, 'not_null' AS rule, 'role' AS column_name, CAST(id AS VARCHAR) AS row_key FROM roles WHERE role IS NULL
UNION ALL
SELECT 'course' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM course WHERE id IS NULL
UNION ALL
SELECT 'course' AS table_name, 'not_null' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM course WHERE name IS NULL
UNION ALL
SELECT 'course' AS table_name, 'not_null' AS rule, 'capacity' AS column_name, CAST(id AS VARCHAR) AS row_key FROM course WHERE capacity IS NULL
UNION ALL
SELECT 'course' AS table_name, 'not_null' AS rule, 'cost' AS column_name, CAST(id AS VARCHAR) AS row_key FROM course WHERE cost IS NULL
UNION ALL
SELECT 'child' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM child WHERE id IS NULL
UNION ALL
SELECT 'child' AS table_name, 'not_null' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM child WHERE name IS NULL
UNION ALL
SELECT 'child' AS table_name, 'not_null' AS rule, 'birth_date' AS column_name, CAST(id AS VARCHAR) AS row_key FROM child WHERE birth_date IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE id IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE name IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'unit_number' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE unit_number IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'street_number' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE street_number IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'address' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE address IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'city' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE city IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'region' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE region IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'zone' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE zone IS NULL
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, 'aditional_info' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE aditional_info IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE id IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE name IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE last_name IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null' AS rule, 'phone' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE phone IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null' AS rule, 'email' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE email IS NULL
UNION ALL
SELECT 'users' AS table_name, 'not_null' AS rule, 'password' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE password IS NULL
UNION ALL
SELECT 'student' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student WHERE id IS NULL
UNION ALL
SELECT 'student' AS table_name, 'not_null' AS rule, 'register_date' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student WHERE register_date IS NULL
UNION ALL
SELECT 'teacher_course' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM teacher_course WHERE id IS NULL
UNION ALL
SELECT 'student_course' AS table_name, 'not_null' AS rule, 'id' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student_course WHERE id IS NULL
UNION ALL
SELECT 'student_course' AS table_name, 'not_null' AS rule, 'modality' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student_course WHERE modality IS NULL
UNION ALL
SELECT 'student_course' AS table_name, 'not_null' AS rule, 'language' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student_course WHERE language IS NULL
