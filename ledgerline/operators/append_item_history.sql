SELECT material_id, classification, ml_prediction, manual_classification, last_change, status,
       min(export_date) AS retrieved_on
FROM clean GROUP BY ALL
