, prev AS (
  SELECT c.*,
         (SELECT max(e.batch_no) FROM clean e WHERE e.material_id = c.material_id AND e.batch_no < c.batch_no) AS p_no
  FROM clean c WHERE c.batch_no = c.n_batches
), typed AS (
  SELECT p.*, e.last_change AS p_lc FROM prev p LEFT JOIN clean e ON e.material_id = p.material_id AND e.batch_no = p.p_no
)
SELECT material_id,
       CASE WHEN p_no IS NULL THEN 'new' ELSE 'changed' END AS change_type,
       CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS "group",
       status, last_change,
       (p_no IS NOT NULL AND p_no < n_batches - 1) AS returning
FROM typed WHERE p_no IS NULL OR last_change IS DISTINCT FROM p_lc
