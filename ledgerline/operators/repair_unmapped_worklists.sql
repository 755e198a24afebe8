, first_rows AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY batch_no) = 1
),
entries AS (
  SELECT nfc_normalize(lower(trim(department))) AS folded, min(faculty) AS faculty
  FROM department_map GROUP BY 1 HAVING count(DISTINCT faculty) = 1
)
SELECT f.material_id, f.department, CASE WHEN e.faculty = '' THEN 'no_faculty_found' ELSE e.faculty END AS "group",
  f.export_date AS added_to_sheet_on
FROM first_rows f JOIN entries e ON nfc_normalize(lower(trim(f.department))) = e.folded
WHERE f.faculty = 'Unmapped'
