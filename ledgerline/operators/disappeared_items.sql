, w AS (SELECT * FROM clean WHERE weekly_no IS NOT NULL)
SELECT a.material_id, a.export_date AS last_seen, a.status AS last_status,
       CASE WHEN a.faculty IS NULL OR a.faculty = '' THEN 'no_faculty_found' ELSE a.faculty END AS "group"
FROM w a WHERE a.weekly_no = a.n_weekly - 1
  AND NOT EXISTS (SELECT 1 FROM w b WHERE b.material_id = a.material_id AND b.weekly_no = b.n_weekly)
