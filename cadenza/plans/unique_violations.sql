-- Rows whose declared-unique value occurs in another row.
SELECT 'roles' AS table_name, 'duplicate_unique' AS rule, 'role' AS column_name, CAST(id AS VARCHAR) AS row_key FROM roles WHERE role IN (SELECT role FROM roles WHERE role IS NOT NULL GROUP BY role HAVING count(*) > 1)
UNION ALL
SELECT 'course' AS table_name, 'duplicate_unique' AS rule, 'name' AS column_name, CAST(id AS VARCHAR) AS row_key FROM course WHERE name IN (SELECT name FROM course WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1)
UNION ALL
SELECT 'users' AS table_name, 'duplicate_unique' AS rule, 'email' AS column_name, CAST(id AS VARCHAR) AS row_key FROM users WHERE email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1)
