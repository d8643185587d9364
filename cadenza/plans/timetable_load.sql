WITH m AS (
  SELECT DISTINCT course_id, weekday, starts_at, ends_at FROM course_meeting
  WHERE weekday IS NOT NULL AND ends_at > starts_at AND course_id IN (SELECT id FROM course)
), cuts AS (
  SELECT weekday, starts_at AS cut FROM m UNION SELECT weekday, ends_at FROM m
), spans AS (
  SELECT weekday, cut AS starts_at, lead(cut) OVER (PARTITION BY weekday ORDER BY cut) AS ends_at FROM cuts
), running AS (
  SELECT s.weekday, s.starts_at, s.ends_at, m.course_id, m.starts_at AS b, m.ends_at AS e
  FROM spans s JOIN m ON m.weekday = s.weekday AND m.starts_at < s.ends_at AND m.ends_at > s.starts_at
), lessons AS (
  SELECT weekday, starts_at, ends_at, count(*) AS lessons FROM running GROUP BY ALL
), present AS (
  SELECT r.weekday, r.starts_at, count(DISTINCT e.student_id) AS students
  FROM (SELECT DISTINCT weekday, starts_at, course_id FROM running) r
  JOIN (SELECT DISTINCT course_id, student_id FROM student_course) e USING (course_id) GROUP BY ALL
)
SELECT weekday, starts_at, ends_at, lessons, coalesce(students, 0) AS students
FROM lessons LEFT JOIN present USING (weekday, starts_at)
