-- The twenty addresses with the most distinct learners.
WITH p AS (
  SELECT DISTINCT child_id, address_id FROM child_address
  WHERE child_id IN (SELECT id FROM child WHERE id IS NOT NULL)
    AND address_id IN (SELECT id FROM address WHERE id IS NOT NULL)
),
n AS (SELECT address_id, count(*)::BIGINT AS learners FROM p GROUP BY address_id)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY learners DESC, address_id)::INT AS rank, address_id, learners FROM n
) WHERE rank <= 20
