, l AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY batch_no DESC) = 1),
k AS (SELECT material_id, max(batch_no) FILTER (WHERE status IS DISTINCT FROM 'Deleted') AS lk FROM clean GROUP BY material_id)
SELECT l.material_id,
       CASE WHEN l.faculty IS NULL OR l.faculty = '' THEN 'no_faculty_found' ELSE l.faculty END AS "group",
       l.last_change, l.export_date AS last_seen,
       (SELECT min(c.export_date) FROM clean c WHERE c.material_id = l.material_id AND c.batch_no > coalesce(k.lk, 0)) AS deleted_since
FROM l JOIN k USING (material_id) WHERE l.status = 'Deleted'
