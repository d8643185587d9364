-- Each distinct student row with learner and guardian names and is_self.
WITH s AS (SELECT DISTINCT * FROM student),
ln AS (SELECT id, min(name) AS learner_name FROM child WHERE id IS NOT NULL GROUP BY id),
gn AS (SELECT id, min(CASE WHEN name IS NOT NULL AND last_name IS NOT NULL THEN name || ' ' || last_name END)
              AS guardian_name FROM users WHERE id IS NOT NULL GROUP BY id)
SELECT s.id AS student_id, s.child_id, ln.learner_name, s.parent_id, gn.guardian_name,
       coalesce(ln.learner_name = gn.guardian_name, false) AS is_self, s.register_date, s.state
FROM s LEFT JOIN ln ON ln.id = s.child_id LEFT JOIN gn ON gn.id = s.parent_id
