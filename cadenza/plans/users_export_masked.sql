-- Distinct accounts with masked email and phone, no password.
WITH u AS (SELECT DISTINCT * FROM users)
SELECT u.id, u.name, u.last_name, r.role,
       CASE WHEN strpos(reverse(u.email), '@') > 0
             AND length(u.email) - strpos(reverse(u.email), '@') + 1 > 1
            THEN left(u.email, 1) || '***' || substr(u.email, length(u.email) - strpos(reverse(u.email), '@') + 1)
       END AS email_masked,
       CASE WHEN length(u.phone) >= 4 THEN '***' || right(u.phone, 4) END AS phone_last4
FROM u LEFT JOIN roles r ON r.id = u.role_id
