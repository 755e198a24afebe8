SELECT sheet_file, material_id, CASE WHEN material_id IS NULL THEN 'no_key' ELSE 'unknown_key' END AS reason, count(*) AS rows
FROM sheet_edits e
WHERE material_id IS NULL OR NOT EXISTS (SELECT 1 FROM export_rows r WHERE r.material_id = e.material_id)
GROUP BY ALL
