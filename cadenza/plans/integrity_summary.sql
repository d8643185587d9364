-- Violations (row and column pairs) and violating rows per table and rule.
SELECT 'roles' AS table_name, 'not_null' AS rule, sum(not_null)::BIGINT AS violations, count(*) FILTER (WHERE not_null > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (role IS NULL)::INT AS not_null,
         coalesce(length(rtrim(role, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(role IN (SELECT role FROM roles WHERE role IS NOT NULL GROUP BY role HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM roles) HAVING sum(not_null) > 0
UNION ALL
SELECT 'roles' AS table_name, 'too_long' AS rule, sum(too_long)::BIGINT AS violations, count(*) FILTER (WHERE too_long > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (role IS NULL)::INT AS not_null,
         coalesce(length(rtrim(role, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(role IN (SELECT role FROM roles WHERE role IS NOT NULL GROUP BY role HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM roles) HAVING sum(too_long) > 0
UNION ALL
SELECT 'roles' AS table_name, 'null_key' AS rule, sum(null_key)::BIGINT AS violations, count(*) FILTER (WHERE null_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (role IS NULL)::INT AS not_null,
         coalesce(length(rtrim(role, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(role IN (SELECT role FROM roles WHERE role IS NOT NULL GROUP BY role HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM roles) HAVING sum(null_key) > 0
UNION ALL
SELECT 'roles' AS table_name, 'duplicate_key' AS rule, sum(duplicate_key)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (role IS NULL)::INT AS not_null,
         coalesce(length(rtrim(role, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(role IN (SELECT role FROM roles WHERE role IS NOT NULL GROUP BY role HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM roles) HAVING sum(duplicate_key) > 0
UNION ALL
SELECT 'roles' AS table_name, 'duplicate_unique' AS rule, sum(duplicate_unique)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_unique > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (role IS NULL)::INT AS not_null,
         coalesce(length(rtrim(role, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM roles WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(role IN (SELECT role FROM roles WHERE role IS NOT NULL GROUP BY role HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM roles) HAVING sum(duplicate_unique) > 0
UNION ALL
SELECT 'course' AS table_name, 'not_null' AS rule, sum(not_null)::BIGINT AS violations, count(*) FILTER (WHERE not_null > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (capacity IS NULL)::INT + (cost IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(name IN (SELECT name FROM course WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM course) HAVING sum(not_null) > 0
UNION ALL
SELECT 'course' AS table_name, 'too_long' AS rule, sum(too_long)::BIGINT AS violations, count(*) FILTER (WHERE too_long > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (capacity IS NULL)::INT + (cost IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(name IN (SELECT name FROM course WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM course) HAVING sum(too_long) > 0
UNION ALL
SELECT 'course' AS table_name, 'null_key' AS rule, sum(null_key)::BIGINT AS violations, count(*) FILTER (WHERE null_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (capacity IS NULL)::INT + (cost IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(name IN (SELECT name FROM course WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM course) HAVING sum(null_key) > 0
UNION ALL
SELECT 'course' AS table_name, 'duplicate_key' AS rule, sum(duplicate_key)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (capacity IS NULL)::INT + (cost IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(name IN (SELECT name FROM course WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM course) HAVING sum(duplicate_key) > 0
UNION ALL
SELECT 'course' AS table_name, 'duplicate_unique' AS rule, sum(duplicate_unique)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_unique > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (capacity IS NULL)::INT + (cost IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(name IN (SELECT name FROM course WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1), false)::INT AS duplicate_unique
  FROM course) HAVING sum(duplicate_unique) > 0
UNION ALL
SELECT 'child' AS table_name, 'not_null' AS rule, sum(not_null)::BIGINT AS violations, count(*) FILTER (WHERE not_null > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (birth_date IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (birth_date IS NOT NULL AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL))::INT AS bad_type,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM child WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM child) HAVING sum(not_null) > 0
UNION ALL
SELECT 'child' AS table_name, 'too_long' AS rule, sum(too_long)::BIGINT AS violations, count(*) FILTER (WHERE too_long > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (birth_date IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (birth_date IS NOT NULL AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL))::INT AS bad_type,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM child WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM child) HAVING sum(too_long) > 0
UNION ALL
SELECT 'child' AS table_name, 'bad_type' AS rule, sum(bad_type)::BIGINT AS violations, count(*) FILTER (WHERE bad_type > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (birth_date IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (birth_date IS NOT NULL AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL))::INT AS bad_type,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM child WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM child) HAVING sum(bad_type) > 0
UNION ALL
SELECT 'child' AS table_name, 'null_key' AS rule, sum(null_key)::BIGINT AS violations, count(*) FILTER (WHERE null_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (birth_date IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (birth_date IS NOT NULL AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL))::INT AS bad_type,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM child WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM child) HAVING sum(null_key) > 0
UNION ALL
SELECT 'child' AS table_name, 'duplicate_key' AS rule, sum(duplicate_key)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (birth_date IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT AS too_long,
         (birth_date IS NOT NULL AND (NOT regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR try_strptime(birth_date, '%Y-%m-%d') IS NULL))::INT AS bad_type,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM child WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM child) HAVING sum(duplicate_key) > 0
UNION ALL
SELECT 'address' AS table_name, 'not_null' AS rule, sum(not_null)::BIGINT AS violations, count(*) FILTER (WHERE not_null > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (unit_number IS NULL)::INT + (street_number IS NULL)::INT + (address IS NULL)::INT + (city IS NULL)::INT + (region IS NULL)::INT + (zone IS NULL)::INT + (aditional_info IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(unit_number, ' ')) > 10, false)::INT + coalesce(length(rtrim(street_number, ' ')) > 10, false)::INT + coalesce(length(rtrim(address, ' ')) > 255, false)::INT + coalesce(length(rtrim(city, ' ')) > 10, false)::INT + coalesce(length(rtrim(region, ' ')) > 10, false)::INT + coalesce(length(rtrim(zone, ' ')) > 10, false)::INT + coalesce(length(rtrim(aditional_info, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM address WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM address) HAVING sum(not_null) > 0
UNION ALL
SELECT 'address' AS table_name, 'too_long' AS rule, sum(too_long)::BIGINT AS violations, count(*) FILTER (WHERE too_long > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (unit_number IS NULL)::INT + (street_number IS NULL)::INT + (address IS NULL)::INT + (city IS NULL)::INT + (region IS NULL)::INT + (zone IS NULL)::INT + (aditional_info IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(unit_number, ' ')) > 10, false)::INT + coalesce(length(rtrim(street_number, ' ')) > 10, false)::INT + coalesce(length(rtrim(address, ' ')) > 255, false)::INT + coalesce(length(rtrim(city, ' ')) > 10, false)::INT + coalesce(length(rtrim(region, ' ')) > 10, false)::INT + coalesce(length(rtrim(zone, ' ')) > 10, false)::INT + coalesce(length(rtrim(aditional_info, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM address WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM address) HAVING sum(too_long) > 0
UNION ALL
SELECT 'address' AS table_name, 'null_key' AS rule, sum(null_key)::BIGINT AS violations, count(*) FILTER (WHERE null_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (unit_number IS NULL)::INT + (street_number IS NULL)::INT + (address IS NULL)::INT + (city IS NULL)::INT + (region IS NULL)::INT + (zone IS NULL)::INT + (aditional_info IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(unit_number, ' ')) > 10, false)::INT + coalesce(length(rtrim(street_number, ' ')) > 10, false)::INT + coalesce(length(rtrim(address, ' ')) > 255, false)::INT + coalesce(length(rtrim(city, ' ')) > 10, false)::INT + coalesce(length(rtrim(region, ' ')) > 10, false)::INT + coalesce(length(rtrim(zone, ' ')) > 10, false)::INT + coalesce(length(rtrim(aditional_info, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM address WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM address) HAVING sum(null_key) > 0
UNION ALL
SELECT 'address' AS table_name, 'duplicate_key' AS rule, sum(duplicate_key)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (unit_number IS NULL)::INT + (street_number IS NULL)::INT + (address IS NULL)::INT + (city IS NULL)::INT + (region IS NULL)::INT + (zone IS NULL)::INT + (aditional_info IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(unit_number, ' ')) > 10, false)::INT + coalesce(length(rtrim(street_number, ' ')) > 10, false)::INT + coalesce(length(rtrim(address, ' ')) > 255, false)::INT + coalesce(length(rtrim(city, ' ')) > 10, false)::INT + coalesce(length(rtrim(region, ' ')) > 10, false)::INT + coalesce(length(rtrim(zone, ' ')) > 10, false)::INT + coalesce(length(rtrim(aditional_info, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM address WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key
  FROM address) HAVING sum(duplicate_key) > 0
UNION ALL
SELECT 'users' AS table_name, 'not_null' AS rule, sum(not_null)::BIGINT AS violations, count(*) FILTER (WHERE not_null > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (last_name IS NULL)::INT + (phone IS NULL)::INT + (email IS NULL)::INT + (password IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(last_name, ' ')) > 255, false)::INT + coalesce(length(rtrim(phone, ' ')) > 14, false)::INT + coalesce(length(rtrim(email, ' ')) > 255, false)::INT + coalesce(length(rtrim(password, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1), false)::INT AS duplicate_unique,
         (role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles WHERE id IS NOT NULL))::INT AS missing_parent
  FROM users) HAVING sum(not_null) > 0
UNION ALL
SELECT 'users' AS table_name, 'too_long' AS rule, sum(too_long)::BIGINT AS violations, count(*) FILTER (WHERE too_long > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (last_name IS NULL)::INT + (phone IS NULL)::INT + (email IS NULL)::INT + (password IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(last_name, ' ')) > 255, false)::INT + coalesce(length(rtrim(phone, ' ')) > 14, false)::INT + coalesce(length(rtrim(email, ' ')) > 255, false)::INT + coalesce(length(rtrim(password, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1), false)::INT AS duplicate_unique,
         (role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles WHERE id IS NOT NULL))::INT AS missing_parent
  FROM users) HAVING sum(too_long) > 0
UNION ALL
SELECT 'users' AS table_name, 'null_key' AS rule, sum(null_key)::BIGINT AS violations, count(*) FILTER (WHERE null_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (last_name IS NULL)::INT + (phone IS NULL)::INT + (email IS NULL)::INT + (password IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(last_name, ' ')) > 255, false)::INT + coalesce(length(rtrim(phone, ' ')) > 14, false)::INT + coalesce(length(rtrim(email, ' ')) > 255, false)::INT + coalesce(length(rtrim(password, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1), false)::INT AS duplicate_unique,
         (role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles WHERE id IS NOT NULL))::INT AS missing_parent
  FROM users) HAVING sum(null_key) > 0
UNION ALL
SELECT 'users' AS table_name, 'duplicate_key' AS rule, sum(duplicate_key)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (last_name IS NULL)::INT + (phone IS NULL)::INT + (email IS NULL)::INT + (password IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(last_name, ' ')) > 255, false)::INT + coalesce(length(rtrim(phone, ' ')) > 14, false)::INT + coalesce(length(rtrim(email, ' ')) > 255, false)::INT + coalesce(length(rtrim(password, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1), false)::INT AS duplicate_unique,
         (role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles WHERE id IS NOT NULL))::INT AS missing_parent
  FROM users) HAVING sum(duplicate_key) > 0
UNION ALL
SELECT 'users' AS table_name, 'duplicate_unique' AS rule, sum(duplicate_unique)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_unique > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (last_name IS NULL)::INT + (phone IS NULL)::INT + (email IS NULL)::INT + (password IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(last_name, ' ')) > 255, false)::INT + coalesce(length(rtrim(phone, ' ')) > 14, false)::INT + coalesce(length(rtrim(email, ' ')) > 255, false)::INT + coalesce(length(rtrim(password, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1), false)::INT AS duplicate_unique,
         (role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles WHERE id IS NOT NULL))::INT AS missing_parent
  FROM users) HAVING sum(duplicate_unique) > 0
UNION ALL
SELECT 'users' AS table_name, 'missing_parent' AS rule, sum(missing_parent)::BIGINT AS violations, count(*) FILTER (WHERE missing_parent > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (name IS NULL)::INT + (last_name IS NULL)::INT + (phone IS NULL)::INT + (email IS NULL)::INT + (password IS NULL)::INT AS not_null,
         coalesce(length(rtrim(name, ' ')) > 255, false)::INT + coalesce(length(rtrim(last_name, ' ')) > 255, false)::INT + coalesce(length(rtrim(phone, ' ')) > 14, false)::INT + coalesce(length(rtrim(email, ' ')) > 255, false)::INT + coalesce(length(rtrim(password, ' ')) > 255, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM users WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         coalesce(email IN (SELECT email FROM users WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1), false)::INT AS duplicate_unique,
         (role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles WHERE id IS NOT NULL))::INT AS missing_parent
  FROM users) HAVING sum(missing_parent) > 0
UNION ALL
SELECT 'child_address' AS table_name, 'missing_parent' AS rule, sum(missing_parent)::BIGINT AS violations, count(*) FILTER (WHERE missing_parent > 0)::BIGINT AS rows
FROM (SELECT (address_id IS NOT NULL AND address_id NOT IN (SELECT id FROM address WHERE id IS NOT NULL))::INT + (child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child WHERE id IS NOT NULL))::INT AS missing_parent
  FROM child_address) HAVING sum(missing_parent) > 0
UNION ALL
SELECT 'student' AS table_name, 'not_null' AS rule, sum(not_null)::BIGINT AS violations, count(*) FILTER (WHERE not_null > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (register_date IS NULL)::INT AS not_null,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child WHERE id IS NOT NULL))::INT + (parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student) HAVING sum(not_null) > 0
UNION ALL
SELECT 'student' AS table_name, 'null_key' AS rule, sum(null_key)::BIGINT AS violations, count(*) FILTER (WHERE null_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (register_date IS NULL)::INT AS not_null,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child WHERE id IS NOT NULL))::INT + (parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student) HAVING sum(null_key) > 0
UNION ALL
SELECT 'student' AS table_name, 'duplicate_key' AS rule, sum(duplicate_key)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (register_date IS NULL)::INT AS not_null,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child WHERE id IS NOT NULL))::INT + (parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student) HAVING sum(duplicate_key) > 0
UNION ALL
SELECT 'student' AS table_name, 'missing_parent' AS rule, sum(missing_parent)::BIGINT AS violations, count(*) FILTER (WHERE missing_parent > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (register_date IS NULL)::INT AS not_null,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (child_id IS NOT NULL AND child_id NOT IN (SELECT id FROM child WHERE id IS NOT NULL))::INT + (parent_id IS NOT NULL AND parent_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student) HAVING sum(missing_parent) > 0
UNION ALL
SELECT 'teacher_course' AS table_name, 'not_null' AS rule, sum(not_null)::BIGINT AS violations, count(*) FILTER (WHERE not_null > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT AS not_null,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM teacher_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM teacher_course) HAVING sum(not_null) > 0
UNION ALL
SELECT 'teacher_course' AS table_name, 'null_key' AS rule, sum(null_key)::BIGINT AS violations, count(*) FILTER (WHERE null_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT AS not_null,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM teacher_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM teacher_course) HAVING sum(null_key) > 0
UNION ALL
SELECT 'teacher_course' AS table_name, 'duplicate_key' AS rule, sum(duplicate_key)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT AS not_null,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM teacher_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM teacher_course) HAVING sum(duplicate_key) > 0
UNION ALL
SELECT 'teacher_course' AS table_name, 'missing_parent' AS rule, sum(missing_parent)::BIGINT AS violations, count(*) FILTER (WHERE missing_parent > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT AS not_null,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM teacher_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM users WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM teacher_course) HAVING sum(missing_parent) > 0
UNION ALL
SELECT 'student_course' AS table_name, 'not_null' AS rule, sum(not_null)::BIGINT AS violations, count(*) FILTER (WHERE not_null > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (modality IS NULL)::INT + (language IS NULL)::INT AS not_null,
         coalesce(length(rtrim(modality, ' ')) > 20, false)::INT + coalesce(length(rtrim(language, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student_course) HAVING sum(not_null) > 0
UNION ALL
SELECT 'student_course' AS table_name, 'too_long' AS rule, sum(too_long)::BIGINT AS violations, count(*) FILTER (WHERE too_long > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (modality IS NULL)::INT + (language IS NULL)::INT AS not_null,
         coalesce(length(rtrim(modality, ' ')) > 20, false)::INT + coalesce(length(rtrim(language, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student_course) HAVING sum(too_long) > 0
UNION ALL
SELECT 'student_course' AS table_name, 'null_key' AS rule, sum(null_key)::BIGINT AS violations, count(*) FILTER (WHERE null_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (modality IS NULL)::INT + (language IS NULL)::INT AS not_null,
         coalesce(length(rtrim(modality, ' ')) > 20, false)::INT + coalesce(length(rtrim(language, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student_course) HAVING sum(null_key) > 0
UNION ALL
SELECT 'student_course' AS table_name, 'duplicate_key' AS rule, sum(duplicate_key)::BIGINT AS violations, count(*) FILTER (WHERE duplicate_key > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (modality IS NULL)::INT + (language IS NULL)::INT AS not_null,
         coalesce(length(rtrim(modality, ' ')) > 20, false)::INT + coalesce(length(rtrim(language, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student_course) HAVING sum(duplicate_key) > 0
UNION ALL
SELECT 'student_course' AS table_name, 'missing_parent' AS rule, sum(missing_parent)::BIGINT AS violations, count(*) FILTER (WHERE missing_parent > 0)::BIGINT AS rows
FROM (SELECT (id IS NULL)::INT + (modality IS NULL)::INT + (language IS NULL)::INT AS not_null,
         coalesce(length(rtrim(modality, ' ')) > 20, false)::INT + coalesce(length(rtrim(language, ' ')) > 20, false)::INT AS too_long,
         (id IS NULL)::INT AS null_key,
         coalesce(id IN (SELECT id FROM student_course WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1), false)::INT AS duplicate_key,
         (student_id IS NOT NULL AND student_id NOT IN (SELECT id FROM student WHERE id IS NOT NULL))::INT + (course_id IS NOT NULL AND course_id NOT IN (SELECT id FROM course WHERE id IS NOT NULL))::INT AS missing_parent
  FROM student_course) HAVING sum(missing_parent) > 0
