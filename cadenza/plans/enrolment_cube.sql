-- Enrolments and fees over every subset of month, canonical modality and language.
WITH vm AS (SELECT modality AS value, count(*) AS n, translate(lower(modality), 'áéíóúü', 'aeiouu') AS k
       FROM student_course WHERE modality IS NOT NULL GROUP BY modality),
cm AS (SELECT v.value, (SELECT arg_min(w.value, (-w.n, w.value)) FROM vm w WHERE w.k = v.k) AS canonical FROM vm v),
vl AS (SELECT language AS value, count(*) AS n, translate(lower(language), 'áéíóúü', 'aeiouu') AS k
       FROM student_course WHERE language IS NOT NULL GROUP BY language),
cl AS (SELECT v.value, (SELECT arg_min(w.value, (-w.n, w.value)) FROM vl w WHERE w.k = v.k) AS canonical FROM vl v),
e AS (
  SELECT strftime(d.registered_at, '%Y-%m') AS month, cm.canonical AS modality, cl.canonical AS language,
         c.cost::DECIMAL(14, 2) AS cost
  FROM (SELECT DISTINCT * FROM student_course) d
  LEFT JOIN cm ON cm.value = d.modality LEFT JOIN cl ON cl.value = d.language
  LEFT JOIN course c ON c.id = d.course_id
)
SELECT month, modality, language, grouping(month, modality, language)::INT AS grouping_id,
       count(*)::BIGINT AS enrolments, coalesce(sum(cost), 0)::DOUBLE AS fees
FROM e GROUP BY CUBE (month, modality, language)
