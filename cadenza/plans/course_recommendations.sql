WITH taken AS (
  SELECT DISTINCT student_id, course_id FROM student_course
  WHERE student_id IN (SELECT id FROM student) AND course_id IN (SELECT id FROM course)
), sizes AS (
  SELECT course_id, count(*) AS n FROM taken GROUP BY ALL
), pairs AS (
  SELECT a.course_id AS a, b.course_id AS b, count(*) AS n
  FROM taken a JOIN taken b ON a.student_id = b.student_id AND a.course_id <> b.course_id GROUP BY ALL
), likeness AS (
  SELECT a, b, pairs.n / (x.n + y.n - pairs.n) AS score
  FROM pairs JOIN sizes x ON x.course_id = a JOIN sizes y ON y.course_id = b
), scores AS (
  SELECT t.student_id, s.b AS course_id, max(s.score) AS score
  FROM taken t JOIN likeness s ON s.a = t.course_id
  ANTI JOIN taken h ON h.student_id = t.student_id AND h.course_id = s.b
  GROUP BY ALL
)
SELECT student_id, row_number() OVER (PARTITION BY student_id ORDER BY score DESC, course_id) AS rank,
       course_id, score
FROM scores QUALIFY rank <= 5
