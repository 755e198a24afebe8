, versions AS (
  SELECT 0 AS v, * FROM clean UNION ALL SELECT 1, * FROM clean WHERE batch_no <> n_batches - 1
),
firsts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY v, material_id ORDER BY batch_no) = 1),
lasts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY v, material_id ORDER BY batch_no DESC) = 1),
states AS (
  SELECT v, material_id, classification, ml_prediction, manual_classification, last_change, status, min(retrieved_on) AS retrieved_on
  FROM versions GROUP BY ALL
),
table_rows AS (
  SELECT 'current' AS table_name, v, f.material_id, to_json([f.department, f.faculty, f.retrieved_on::VARCHAR, f.title, l.classification,
    l.ml_prediction, l.manual_classification, l.last_change::VARCHAR, l.status])::VARCHAR AS content FROM firsts f JOIN lasts l USING (v, material_id)
  UNION ALL
  SELECT 'item_history', v, material_id, to_json([classification, ml_prediction, manual_classification, last_change::VARCHAR, status,
    retrieved_on::VARCHAR])::VARCHAR FROM states
  UNION ALL
  SELECT 'archive', v, material_id, to_json([retrieved_on::VARCHAR, source_file, faculty, department, title, classification, ml_prediction,
    manual_classification, last_change::VARCHAR, status])::VARCHAR FROM firsts
),
per_key AS (
  SELECT table_name, material_id, count(*) FILTER (v = 0) AS rows_before, count(*) FILTER (v = 1) AS rows_after,
    list(content ORDER BY content) FILTER (v = 0) AS a, list(content ORDER BY content) FILTER (v = 1) AS b
  FROM table_rows GROUP BY table_name, material_id
)
SELECT table_name, material_id, rows_before, rows_after, CASE WHEN rows_after = 0 THEN 'removed' ELSE 'changed' END AS effect
FROM per_key WHERE a IS DISTINCT FROM b AND EXISTS (SELECT 1 FROM bfiles WHERE n_batches > 1)
