-- Guardians with two or more distinct registered learners.
SELECT parent_id, list(DISTINCT child_id ORDER BY child_id) AS child_ids,
       count(DISTINCT child_id)::BIGINT AS n_children
FROM student WHERE parent_id IS NOT NULL AND child_id IS NOT NULL
GROUP BY parent_id HAVING count(DISTINCT child_id) >= 2
