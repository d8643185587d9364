WITH m AS (
  SELECT DISTINCT course_id, weekday, starts_at, ends_at FROM course_meeting
  WHERE weekday IS NOT NULL AND ends_at > starts_at AND course_id IN (SELECT id FROM course)
), slots AS (
  SELECT d.weekday, s.starts_at FROM range(1, 8) d(weekday), range(900, 1201, 15) s(starts_at)
), held AS (
  SELECT DISTINCT m.course_id, s.weekday, s.starts_at FROM slots s
  JOIN m ON m.weekday = s.weekday AND m.starts_at < s.starts_at + 60 AND m.ends_at > s.starts_at
), learns AS (
  SELECT DISTINCT student_id AS person, course_id FROM student_course WHERE student_id IS NOT NULL
), teaches AS (
  SELECT DISTINCT teacher_id AS person, course_id FROM teacher_course WHERE teacher_id IS NOT NULL
), busy_students AS (
  SELECT e.course_id, b.weekday, b.starts_at, count(*) AS n FROM learns e JOIN
    (SELECT DISTINCT person, weekday, starts_at FROM learns JOIN held USING (course_id)) b USING (person)
  GROUP BY ALL
), busy_teachers AS (
  SELECT DISTINCT e.course_id, b.weekday, b.starts_at FROM teaches e JOIN
    (SELECT DISTINCT person, weekday, starts_at FROM teaches JOIN held USING (course_id)) b USING (person)
), free AS (
  SELECT c.id AS course_id, s.weekday, s.starts_at, coalesce(b.n, 0) AS busy_students
  FROM (SELECT DISTINCT id FROM course) c CROSS JOIN slots s
  LEFT JOIN busy_students b ON b.course_id = c.id AND b.weekday = s.weekday AND b.starts_at = s.starts_at
  ANTI JOIN busy_teachers t ON t.course_id = c.id AND t.weekday = s.weekday AND t.starts_at = s.starts_at
)
SELECT o.course_id, o.weekday, o.starts_at, coalesce(n.students, 0) AS students, o.busy_students
FROM free o LEFT JOIN (SELECT course_id, count(*) AS students FROM learns GROUP BY ALL) n USING (course_id)
QUALIFY row_number() OVER (PARTITION BY o.course_id, o.weekday ORDER BY o.busy_students, o.starts_at) = 1
