SELECT c.material_id,
       CASE WHEN c.faculty IS NULL OR c.faculty = '' THEN 'no_faculty_found' ELSE c.faculty END AS "group",
       c.retrieved_on
FROM clean c
WHERE c.batch_no = c.n_batches
  AND NOT EXISTS (SELECT 1 FROM clean e WHERE e.material_id = c.material_id AND e.batch_no < c.batch_no)
