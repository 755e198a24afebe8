, a AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY export_date, source_file) = 1)
SELECT material_id, faculty, status, retrieved_on FROM a WHERE faculty = 'FSB' AND status = 'Active'
