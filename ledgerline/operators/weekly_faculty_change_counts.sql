, b AS (SELECT * FROM clean WHERE batch_no = n_batches),
a AS (SELECT * FROM clean WHERE batch_no = n_batches - 1)
SELECT CASE WHEN b.faculty IS NULL OR b.faculty = '' THEN 'no_faculty_found' ELSE b.faculty END AS "group",
       count(*) FILTER (WHERE a.material_id IS NULL) AS new_items,
       count(*) FILTER (WHERE a.material_id IS NOT NULL AND a.last_change IS DISTINCT FROM b.last_change) AS changed_items
FROM b LEFT JOIN a USING (material_id)
GROUP BY 1 HAVING new_items > 0 OR changed_items > 0
