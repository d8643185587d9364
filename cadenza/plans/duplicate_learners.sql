-- Learners under several ids with one normalised name and valid birth date.
WITH c AS (
  SELECT DISTINCT id,
         lower(regexp_replace(regexp_replace(name, '\s+', ' ', 'g'), '^ | $', '', 'g')) AS name_key,
         CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(birth_date, '%Y-%m-%d')::DATE END AS birth_date
  FROM child
)
SELECT name_key, birth_date, list(id ORDER BY id) AS child_ids, count(*)::BIGINT AS n
FROM c WHERE id IS NOT NULL AND name_key IS NOT NULL AND birth_date IS NOT NULL
GROUP BY name_key, birth_date HAVING count(*) >= 2
