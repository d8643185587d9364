-- Whole rows arriving more than once, per table.
SELECT 'roles' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*)::BIGINT AS copies FROM roles GROUP BY id, role HAVING count(*) > 1
UNION ALL
SELECT 'course' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*)::BIGINT AS copies FROM course GROUP BY id, name, capacity, cost HAVING count(*) > 1
UNION ALL
SELECT 'child' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*)::BIGINT AS copies FROM child GROUP BY id, name, birth_date HAVING count(*) > 1
UNION ALL
SELECT 'address' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*)::BIGINT AS copies FROM address GROUP BY id, name, unit_number, street_number, address, city, region, zone, aditional_info HAVING count(*) > 1
UNION ALL
SELECT 'users' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*)::BIGINT AS copies FROM users GROUP BY id, name, last_name, phone, email, password, role_id HAVING count(*) > 1
UNION ALL
SELECT 'child_address' AS table_name, coalesce(CAST(address_id AS VARCHAR), '') || ':' || coalesce(CAST(child_id AS VARCHAR), '') AS row_key, count(*)::BIGINT AS copies FROM child_address GROUP BY address_id, child_id HAVING count(*) > 1
UNION ALL
SELECT 'student' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*)::BIGINT AS copies FROM student GROUP BY id, child_id, parent_id, register_date, state HAVING count(*) > 1
UNION ALL
SELECT 'teacher_course' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*)::BIGINT AS copies FROM teacher_course GROUP BY id, teacher_id, course_id HAVING count(*) > 1
UNION ALL
SELECT 'student_course' AS table_name, CAST(id AS VARCHAR) AS row_key, count(*)::BIGINT AS copies FROM student_course GROUP BY id, student_id, course_id, modality, language, registered_at HAVING count(*) > 1
