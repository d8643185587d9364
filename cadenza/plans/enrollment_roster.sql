-- One row per distinct enrolment with learner, guardian, state and course name.
WITH e AS (SELECT DISTINCT * FROM student_course),
st AS (
  SELECT id, child_id, parent_id, state FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY child_id NULLS LAST, parent_id NULLS LAST,
                                 register_date NULLS LAST, state NULLS LAST) AS rn
    FROM student WHERE id IS NOT NULL) WHERE rn = 1
),
ln AS (SELECT id, min(name) AS learner_name FROM child WHERE id IS NOT NULL GROUP BY id),
gn AS (SELECT id, min(CASE WHEN name IS NOT NULL AND last_name IS NOT NULL THEN name || ' ' || last_name END)
              AS guardian_name FROM users WHERE id IS NOT NULL GROUP BY id)
SELECT e.id AS enrolment_id, e.student_id, ln.learner_name, st.parent_id, gn.guardian_name, st.state,
       e.course_id, c.name AS course_name, e.modality, e.language, e.registered_at
FROM e LEFT JOIN st ON st.id = e.student_id
LEFT JOIN ln ON ln.id = st.child_id LEFT JOIN gn ON gn.id = st.parent_id
LEFT JOIN course c ON c.id = e.course_id
