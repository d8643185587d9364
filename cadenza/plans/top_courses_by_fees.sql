-- The ten courses with the most fees, ties by course id.
WITH e AS (SELECT DISTINCT * FROM student_course),
n AS (SELECT course_id, count(*) AS enrolled FROM e WHERE course_id IS NOT NULL GROUP BY course_id),
o AS (
  SELECT c.id AS course_id, c.name, c.capacity, coalesce(n.enrolled, 0)::BIGINT AS enrolled,
         greatest(coalesce(n.enrolled, 0) - c.capacity, 0)::BIGINT AS over_by,
         (coalesce(n.enrolled, 0) * c.cost::DECIMAL(14, 2))::DOUBLE AS fees
  FROM course c LEFT JOIN n ON n.course_id = c.id
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY fees DESC, course_id)::INT AS rank,
         course_id, name, enrolled, capacity, over_by, fees FROM o
) WHERE rank <= 10
