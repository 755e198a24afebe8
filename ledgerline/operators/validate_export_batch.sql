, cnt AS (SELECT source_file, material_id, count(*) AS copies FROM nrows WHERE material_id IS NOT NULL GROUP BY ALL),
conf AS (SELECT source_file, material_id FROM ver WHERE n_versions > 1 GROUP BY ALL)
SELECT c.source_file, c.material_id, 'conflicting_key' AS reason, c.copies AS rejected_rows
FROM cnt c JOIN conf USING (source_file, material_id)
UNION ALL
SELECT source_file, NULL AS material_id, 'null_key' AS reason, count(*) AS rejected_rows FROM nrows WHERE material_id IS NULL GROUP BY ALL
