SELECT CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS "group", material_id, export_date AS added_to_sheet_on
FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY export_date, source_file) = 1
