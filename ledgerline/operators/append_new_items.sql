SELECT material_id, export_date AS added_to_sheet_on, faculty, department, title, status, last_change
FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY export_date, source_file) = 1
