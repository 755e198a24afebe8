SELECT material_id, retrieved_on, source_file, faculty, department, title,
       classification, ml_prediction, manual_classification, last_change, status
FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY export_date, source_file) = 1
