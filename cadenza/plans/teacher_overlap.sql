WITH m AS (
  SELECT DISTINCT course_id, weekday, starts_at, ends_at FROM course_meeting
  WHERE weekday IS NOT NULL AND ends_at > starts_at
), attended AS (
  SELECT DISTINCT t.teacher_id, m.* FROM teacher_course t JOIN m USING (course_id)
  WHERE t.teacher_id IN (SELECT id FROM users) AND t.course_id IN (SELECT id FROM course)
)
SELECT a.teacher_id, a.weekday, a.course_id AS course_a, a.starts_at AS starts_a, a.ends_at AS ends_a,
       b.course_id AS course_b, b.starts_at AS starts_b, b.ends_at AS ends_b
FROM attended a JOIN attended b
  ON a.teacher_id = b.teacher_id AND a.weekday = b.weekday AND a.course_id < b.course_id
 AND a.starts_at < b.ends_at AND b.starts_at < a.ends_at
