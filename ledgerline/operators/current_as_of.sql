, f AS (SELECT * FROM clean WHERE export_date <= DATE '2024-12-01' QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY batch_no) = 1),
l AS (SELECT * FROM clean WHERE export_date <= DATE '2024-12-01' QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY batch_no DESC) = 1)
SELECT f.material_id, f.department, f.faculty, f.retrieved_on, f.title,
       l.classification, l.ml_prediction, l.manual_classification, l.last_change, l.status
FROM f JOIN l USING (material_id)
