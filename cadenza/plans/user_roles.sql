-- Every users row with its role name; no password.
SELECT u.id, u.name, u.last_name, u.phone, u.email, u.role_id, r.role
FROM users u LEFT JOIN roles r ON r.id = u.role_id
