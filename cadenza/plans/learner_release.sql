-- Each level groups the learners that no finer level has published.
WITH births AS (
  SELECT id, min(CASE WHEN regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(birth_date AS DATE) END) AS d
  FROM child GROUP BY id
), cities AS (
  SELECT h.child_id AS id, min(lower(trim(a.city, ' '))) AS city
  FROM child_address h JOIN address a ON a.id = h.address_id GROUP BY ALL
), enrolled AS (
  SELECT s.child_id AS id, count(*) AS n
  FROM (SELECT DISTINCT id, child_id FROM student) s
  JOIN (SELECT DISTINCT * FROM student_course) e ON e.student_id = s.id GROUP BY ALL
), l1 AS (
  SELECT b.id, strftime(d, '%Y-%m') AS born, city, coalesce(n, 0) AS n,
         count(*) OVER (PARTITION BY strftime(d, '%Y-%m'), city) AS size
  FROM births b LEFT JOIN cities c USING (id) LEFT JOIN enrolled e USING (id)
), l2 AS (
  SELECT id, born[:4] AS born, city, n, count(*) OVER (PARTITION BY born[:4], city) AS size FROM l1 WHERE size < 10
), l3 AS (
  SELECT id, born, NULL AS city, n, count(*) OVER (PARTITION BY born) AS size FROM l2 WHERE size < 10
), l4 AS (
  SELECT id, NULL AS born, NULL AS city, n, count(*) OVER () AS size FROM l3 WHERE size < 10
)
SELECT born, city, count(*) AS learners, sum(n)::BIGINT AS enrolments
FROM (FROM l1 UNION ALL FROM l2 UNION ALL FROM l3 UNION ALL FROM l4) WHERE size >= 10 GROUP BY born, city
