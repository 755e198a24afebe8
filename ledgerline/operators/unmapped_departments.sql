, d AS (
  SELECT n.department, count(*) AS rows, count(DISTINCT n.material_id) AS items, min(f.export_date) AS first_seen
  FROM nrows n LEFT JOIN files f ON n.source_file = f.file_path GROUP BY n.department
)
SELECT d.department, d.rows, d.items, d.first_seen,
  (SELECT min(m.department) FROM department_map m WHERE nfc_normalize(lower(trim(m.department))) = nfc_normalize(lower(trim(d.department)))) AS near_match
FROM d WHERE NOT EXISTS (SELECT 1 FROM department_map m WHERE m.department = d.department)
