-- Fees and enrolments per (canonical modality, course), per modality, and overall.
WITH vm AS (SELECT modality AS value, count(*) AS n, translate(lower(modality), 'áéíóúü', 'aeiouu') AS k
            FROM student_course WHERE modality IS NOT NULL GROUP BY modality),
cm AS (SELECT v.value, (SELECT arg_min(w.value, (-w.n, w.value)) FROM vm w WHERE w.k = v.k) AS canonical FROM vm v),
e AS (
  SELECT cm.canonical AS modality, d.course_id, c.cost::DECIMAL(14, 2) AS cost
  FROM (SELECT DISTINCT * FROM student_course) d JOIN course c ON c.id = d.course_id
  LEFT JOIN cm ON cm.value = d.modality
)
SELECT CASE grouping(modality, course_id) WHEN 0 THEN 'course' WHEN 1 THEN 'modality' ELSE 'total' END AS level,
       modality, course_id, count(*)::BIGINT AS enrolments, sum(cost)::DOUBLE AS fees
FROM e GROUP BY ROLLUP (modality, course_id)
