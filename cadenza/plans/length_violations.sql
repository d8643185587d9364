-- Text over its limit once trailing spaces are removed.
SELECT 'roles' AS table_name, 'too_long' AS rule, 'role' AS column_name, CAST(id AS VARCHAR) AS row_key FROM roles WHERE length(rtrim(role, ' ')) > 20
UNION ALL
SELECT 'course' AS table_name, 'too_long' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM course WHERE length(rtrim(name, ' ')) > 255
UNION ALL
SELECT 'child' AS table_name, 'too_long' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM child WHERE length(rtrim(name, ' ')) > 255
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE length(rtrim(name, ' ')) > 255
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, 'unit_number' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE length(rtrim(unit_number, ' ')) > 10
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, 'street_number' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE length(rtrim(street_number, ' ')) > 10
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, 'address' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE length(rtrim(address, ' ')) > 255
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, 'city' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE length(rtrim(city, ' ')) > 10
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, 'region' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE length(rtrim(region, ' ')) > 10
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, 'zone' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE length(rtrim(zone, ' ')) > 10
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, 'aditional_info' AS column_name, CAST(id AS VARCHAR) AS row_key FROM address WHERE length(rtrim(aditional_info, ' ')) > 255
UNION ALL
SELECT 'users' AS table_name, 'too_long' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE length(rtrim(name, ' ')) > 255
UNION ALL
SELECT 'users' AS table_name, 'too_long' AS rule, 'last_name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE length(rtrim(last_name, ' ')) > 255
UNION ALL
SELECT 'users' AS table_name, 'too_long' AS rule, 'phone' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE length(rtrim(phone, ' ')) > 14
UNION ALL
SELECT 'users' AS table_name, 'too_long' AS rule, 'email' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE length(rtrim(email, ' ')) > 255
UNION ALL
SELECT 'users' AS table_name, 'too_long' AS rule, 'password' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE length(rtrim(password, ' ')) > 255
UNION ALL
SELECT 'student_course' AS table_name, 'too_long' AS rule, 'modality' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student_course WHERE length(rtrim(modality, ' ')) > 20
UNION ALL
SELECT 'student_course' AS table_name, 'too_long' AS rule, 'language' AS column_name, CAST(id AS VARCHAR) AS row_key FROM student_course WHERE length(rtrim(language, ' ')) > 20
