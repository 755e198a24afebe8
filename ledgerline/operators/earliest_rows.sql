SELECT material_id, source_file, retrieved_on, classification, ml_prediction, manual_classification, last_change, status
FROM clean QUALIFY export_date = min(export_date) OVER (PARTITION BY material_id)
