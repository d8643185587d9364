-- Distinct existing learner-address pairs, learners per address, the address's city.
WITH p AS (
  SELECT DISTINCT child_id, address_id FROM child_address
  WHERE child_id IN (SELECT id FROM child WHERE id IS NOT NULL)
    AND address_id IN (SELECT id FROM address WHERE id IS NOT NULL)
),
n AS (SELECT address_id, count(*)::BIGINT AS learners_at_address FROM p GROUP BY address_id),
c AS (SELECT id, min(city) AS city FROM address GROUP BY id)
SELECT p.child_id, p.address_id, n.learners_at_address, c.city
FROM p JOIN n USING (address_id) LEFT JOIN c ON c.id = p.address_id
