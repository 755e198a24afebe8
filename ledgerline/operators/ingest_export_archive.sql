, p AS (
  SELECT *, lag(batch_no) OVER w AS pb,
    (lag(classification) OVER w IS DISTINCT FROM classification OR lag(ml_prediction) OVER w IS DISTINCT FROM ml_prediction
     OR lag(manual_classification) OVER w IS DISTINCT FROM manual_classification
     OR lag(last_change) OVER w IS DISTINCT FROM last_change OR lag(status) OVER w IS DISTINCT FROM status) AS d,
    row_number() OVER (PARTITION BY material_id, classification, ml_prediction, manual_classification, last_change, status ORDER BY batch_no) AS sr
  FROM clean WINDOW w AS (PARTITION BY material_id ORDER BY batch_no)
), k AS (
  SELECT source_file, count(*) FILTER (WHERE pb IS NULL) AS new_keys, count(*) FILTER (WHERE pb IS NOT NULL AND d) AS updated_keys,
         count(*) FILTER (WHERE sr = 1) AS history_added
  FROM p GROUP BY source_file
), rin AS (SELECT source_file, count(*) AS rows_in FROM export_rows GROUP BY source_file),
rej AS (
  SELECT source_file, count(*) AS n FROM nrows WHERE material_id IS NULL GROUP BY source_file
  UNION ALL
  SELECT n.source_file, count(*) FROM nrows n JOIN (SELECT DISTINCT source_file, material_id FROM ver WHERE n_versions > 1) c
    ON n.source_file = c.source_file AND n.material_id = c.material_id GROUP BY n.source_file
)
SELECT b.source_file, b.export_date, coalesce(rin.rows_in, 0) AS rows_in,
  coalesce((SELECT sum(n) FROM rej WHERE rej.source_file = b.source_file), 0) AS rows_rejected,
  coalesce(k.new_keys, 0) AS new_keys, coalesce(k.updated_keys, 0) AS updated_keys,
  coalesce(k.history_added, 0) AS history_added, coalesce(k.new_keys, 0) AS archive_added
FROM bfiles b LEFT JOIN k USING (source_file) LEFT JOIN rin USING (source_file)
