-- Each batch is checked against the accounts accepted before it.
WITH RECURSIVE u AS (
  SELECT row_number() OVER () AS n, u.*,
    CASE WHEN role IN ('admin', 'sup') THEN 1 WHEN role = 'maestro' THEN 2 WHEN role = 'padre' THEN 3
         WHEN role = 'estudiante' THEN 4 ELSE 5 END AS batch
  FROM users u LEFT JOIN (SELECT id AS rid, role FROM roles) ON rid = role_id
), own AS (
  SELECT *,
    (name IS NULL OR last_name IS NULL OR phone IS NULL OR email IS NULL OR password IS NULL) AS not_null,
    coalesce(length(rtrim(phone, ' ')) > 14, false) OR coalesce(length(rtrim(name, ' ')) > 255, false)
      OR coalesce(length(rtrim(last_name, ' ')) > 255, false) OR coalesce(length(rtrim(email, ' ')) > 255, false)
      OR coalesce(length(rtrim(password, ' ')) > 255, false) AS too_long,
    count(*) OVER (PARTITION BY batch, id) > 1 AS same_id,
    email IS NOT NULL AND count(*) OVER (PARTITION BY batch, email) > 1 AS same_email,
    role_id IS NOT NULL AND role_id NOT IN (SELECT id FROM roles) AS no_parent
  FROM u
), stored AS (
  SELECT 0 AS step, [0::BIGINT] AS ids, ['']::VARCHAR[] AS emails
  UNION ALL
  SELECT s.step + 1, s.ids || coalesce(a.ids, []), s.emails || coalesce(a.emails, [])
  FROM stored s, LATERAL (
    SELECT list(o.id) AS ids, list(o.email) AS emails FROM own o
    WHERE o.batch = s.step + 1 AND NOT (not_null OR too_long OR same_id OR same_email OR no_parent)
      AND NOT list_contains(s.ids, o.id) AND NOT list_contains(s.emails[2:], o.email)) a
  WHERE s.step < 5
), before AS (
  SELECT s.step + 1 AS batch, unnest(s.ids[2:]) AS id, unnest(s.emails[2:]) AS email FROM stored s
), judged AS (
  SELECT o.batch, o.id, list_filter([
    CASE WHEN same_id OR EXISTS (FROM before b WHERE b.batch = o.batch AND b.id = o.id) THEN 'duplicate_key' END,
    CASE WHEN same_email OR EXISTS (FROM before b WHERE b.batch = o.batch AND b.email = o.email)
         THEN 'duplicate_unique' END,
    CASE WHEN no_parent THEN 'missing_parent' END, CASE WHEN not_null THEN 'not_null' END,
    CASE WHEN too_long THEN 'too_long' END], lambda x: x IS NOT NULL) AS rules
  FROM own o
)
SELECT batch, id, len(rules) = 0 AS accepted, rules FROM judged
