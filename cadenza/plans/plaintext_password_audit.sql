-- Hashed, plain-text and missing password counts.
SELECT count(*)::BIGINT AS user_rows,
       count(*) FILTER (WHERE regexp_full_match(password, '\$2[aby]\$[0-9]{2}\$[./A-Za-z0-9]{53}'))::BIGINT AS hashed,
       count(*) FILTER (WHERE password IS NOT NULL
                        AND NOT regexp_full_match(password, '\$2[aby]\$[0-9]{2}\$[./A-Za-z0-9]{53}'))::BIGINT AS plain,
       count(*) FILTER (WHERE password IS NULL)::BIGINT AS missing,
       count(DISTINCT id) FILTER (WHERE password IS NOT NULL
                        AND NOT regexp_full_match(password, '\$2[aby]\$[0-9]{2}\$[./A-Za-z0-9]{53}'))::BIGINT
         AS distinct_users_plain
FROM users
