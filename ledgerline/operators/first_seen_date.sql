SELECT material_id, export_date AS first_seen, source_file AS first_file
FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY export_date, source_file) = 1
