-- Rows read, accepted and rejected per table when loading parents first;
-- a reference must name an accepted parent row.
WITH roles_checked AS (
  SELECT *, (id IS NULL
      OR role IS NULL
      OR coalesce(length(rtrim(role, ' ')) > 20, false)
      OR id IS NULL
      OR coalesce(id IN (SELECT id FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)
      OR coalesce(role IN (SELECT role FROM roles WHERE role IS NOT NULL GROUP BY role HAVING count(*) > 1), false)) AS bad FROM roles
),
roles_ok AS (SELECT DISTINCT id FROM roles_checked WHERE NOT bad),
course_checked AS (
  SELECT *, (id IS NULL
      OR name IS NULL
      OR capacity IS NULL
      OR cost IS NULL
      OR coalesce(length(rtrim(name, ' ')) > 255, false)
      OR id IS NULL
      OR coalesce(id IN (SELECT id FROM course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)
      OR coalesce(name IN (SELECT name FROM course WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1), false)) AS bad FROM course
),
course_ok AS (SELECT DISTINCT id FROM course_checked WHERE NOT bad),
child_checked AS (
  SELECT *, (id IS NULL
      OR name IS NULL
      OR birth_date IS NULL
      OR coalesce(length(rtrim(name, ' ')) > 255, false)
      OR (birth_date IS NOT NULL AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL))
      OR id IS NULL
      OR coalesce(id IN (SELECT id FROM child WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)) AS bad FROM child
),
child_ok AS (SELECT DISTINCT id FROM child_checked WHERE NOT bad),
address_checked AS (
  SELECT *, (id IS NULL
      OR name IS NULL
      OR unit_number IS NULL
      OR street_number IS NULL
      OR address IS NULL
      OR city IS NULL
      OR region IS NULL
      OR zone IS NULL
      OR aditional_info IS NULL
      OR coalesce(length(rtrim(name, ' ')) > 255, false)
      OR coalesce(length(rtrim(unit_number, ' ')) > 10, false)
      OR coalesce(length(rtrim(street_number, ' ')) > 10, false)
      OR coalesce(length(rtrim(address, ' ')) > 255, false)
      OR coalesce(length(rtrim(city, ' ')) > 10, false)
      OR coalesce(length(rtrim(region, ' ')) > 10, false)
      OR coalesce(length(rtrim(zone, ' ')) > 10, false)
      OR coalesce(length(rtrim(aditional_info, ' ')) > 255, false)
      OR id IS NULL
      OR coalesce(id IN (SELECT id FROM address WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)) AS bad FROM address
),
address_ok AS (SELECT DISTINCT id FROM address_checked WHERE NOT bad),
users_checked AS (
  SELECT *, (id IS NULL
      OR name IS NULL
      OR last_name IS NULL
      OR phone IS NULL
      OR email IS NULL
      OR password IS NULL
      OR coalesce(length(rtrim(name, ' ')) > 255, false)
      OR coalesce(length(rtrim(last_name, ' ')) > 255, false)
      OR coalesce(length(rtrim(phone, ' ')) > 14, false)
      OR coalesce(length(rtrim(email, ' ')) > 255, false)
      OR coalesce(length(rtrim(password, ' ')) > 255, false)
      OR id IS NULL
      OR coalesce(id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)
      OR coalesce(email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1), false)
      OR (role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles_ok))) AS bad FROM users
),
users_ok AS (SELECT DISTINCT id FROM users_checked WHERE NOT bad),
child_address_checked AS (
  SELECT *, ((address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM address_ok))
      OR (child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child_ok))) AS bad FROM child_address
),
student_checked AS (
  SELECT *, (id IS NULL
      OR register_date IS NULL
      OR id IS NULL
      OR coalesce(id IN (SELECT id FROM student WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)
      OR (child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child_ok))
      OR (parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM users_ok))) AS bad FROM student
),
student_ok AS (SELECT DISTINCT id FROM student_checked WHERE NOT bad),
teacher_course_checked AS (
  SELECT *, (id IS NULL
      OR id IS NULL
      OR coalesce(id IN (SELECT id FROM teacher_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)
      OR (teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM users_ok))
      OR (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course_ok))) AS bad FROM teacher_course
),
teacher_course_ok AS (SELECT DISTINCT id FROM teacher_course_checked WHERE NOT bad),
student_course_checked AS (
  SELECT *, (id IS NULL
      OR modality IS NULL
      OR language IS NULL
      OR coalesce(length(rtrim(modality, ' ')) > 20, false)
      OR coalesce(length(rtrim(language, ' ')) > 20, false)
      OR id IS NULL
      OR coalesce(id IN (SELECT id FROM student_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)
      OR (student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student_ok))
      OR (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course_ok))) AS bad FROM student_course
),
student_course_ok AS (SELECT DISTINCT id FROM student_course_checked WHERE NOT bad)
SELECT 'roles' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM roles_checked
UNION ALL
SELECT 'course' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM course_checked
UNION ALL
SELECT 'child' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM child_checked
UNION ALL
SELECT 'address' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM address_checked
UNION ALL
SELECT 'users' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM users_checked
UNION ALL
SELECT 'child_address' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM child_address_checked
UNION ALL
SELECT 'student' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM student_checked
UNION ALL
SELECT 'teacher_course' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM teacher_course_checked
UNION ALL
SELECT 'student_course' AS table_name, count(*)::BIGINT AS rows_read, count(*) FILTER (WHERE NOT bad)::BIGINT AS rows_accepted, count(*) FILTER (WHERE bad)::BIGINT AS rows_rejected FROM student_course_checked
