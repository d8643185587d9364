-- Spreads the smallest id over shared names and birth dates until it stays put.
WITH RECURSIVE named AS (
  SELECT DISTINCT id, birth_date || ' ' || lower(trim(regexp_replace(name, '\s+', ' ', 'g'))) AS person
  FROM child WHERE name IS NOT NULL AND regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}')
    AND TRY_CAST(birth_date AS DATE) IS NOT NULL
), links AS (
  SELECT DISTINCT a.id AS a, b.id AS b FROM named a JOIN named b USING (person) WHERE a.id <> b.id
), reached AS (
  SELECT DISTINCT id AS a, id AS b FROM child
  UNION
  SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), ids AS (
  SELECT a AS child_id, min(b) AS kept_id FROM reached GROUP BY a
)
SELECT kept_id AS child_id,
  coalesce(list_sort(list(DISTINCT i.child_id) FILTER (i.child_id <> kept_id)), []) AS merged_ids,
  coalesce(list_sort(list(DISTINCT s.id) FILTER (s.id IS NOT NULL)), []) AS student_ids,
  coalesce(list_sort(list(DISTINCT h.address_id) FILTER (h.address_id IS NOT NULL)), []) AS address_ids
FROM ids i LEFT JOIN student s ON s.child_id = i.child_id
LEFT JOIN child_address h ON h.child_id = i.child_id
GROUP BY kept_id
