-- Accounts per role name; NULL role for missing or unknown role ids.
SELECT r.role, count(DISTINCT u.id)::BIGINT AS users, count(*)::BIGINT AS rows
FROM users u LEFT JOIN roles r ON r.id = u.role_id
GROUP BY r.role
