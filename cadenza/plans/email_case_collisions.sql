-- Emails differing only in case or surrounding white space.
WITH u AS (
  SELECT DISTINCT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email_folded, email, id
  FROM users WHERE email IS NOT NULL
)
SELECT email_folded, list(DISTINCT email ORDER BY email) AS spellings,
       list(DISTINCT id ORDER BY id) FILTER (WHERE id IS NOT NULL) AS user_ids
FROM u GROUP BY email_folded HAVING count(DISTINCT email) >= 2
