, s AS (
  SELECT material_id, batch_no, export_date, classification, ml_prediction, manual_classification, last_change, status,
         lag(batch_no) OVER w AS pb,
         (lag(classification) OVER w IS DISTINCT FROM classification OR lag(ml_prediction) OVER w IS DISTINCT FROM ml_prediction
          OR lag(manual_classification) OVER w IS DISTINCT FROM manual_classification
          OR lag(last_change) OVER w IS DISTINCT FROM last_change OR lag(status) OVER w IS DISTINCT FROM status) AS d
  FROM clean WINDOW w AS (PARTITION BY material_id ORDER BY batch_no)
), v AS (
  SELECT *, row_number() OVER (PARTITION BY material_id ORDER BY batch_no) AS n FROM s WHERE pb IS NULL OR d
)
SELECT material_id || '-' || n AS version_id, material_id,
       CASE WHEN n > 1 THEN material_id || '-' || (n - 1) END AS previous_version,
       list_transform(range(1, n), lambda i: material_id || '-' || i) AS old_versions,
       export_date AS last_modified, classification, ml_prediction, manual_classification, last_change, status
FROM v
