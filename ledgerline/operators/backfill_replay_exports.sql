, p AS (
  SELECT *, lag(batch_no) OVER (PARTITION BY material_id ORDER BY batch_no) AS pb,
    row_number() OVER (PARTITION BY material_id, classification, ml_prediction, manual_classification, last_change, status ORDER BY batch_no) AS sr
  FROM clean
), k AS (SELECT batch_no, count(*) FILTER (WHERE pb IS NULL) AS nk, count(*) FILTER (WHERE sr = 1) AS ha FROM p GROUP BY batch_no)
SELECT CAST(b.batch_no AS INTEGER) AS step, b.source_file, b.export_date,
  CAST(sum(coalesce(k.nk, 0)) OVER w AS BIGINT) AS current_rows, CAST(sum(coalesce(k.ha, 0)) OVER w AS BIGINT) AS history_rows,
  CAST(sum(coalesce(k.nk, 0)) OVER w AS BIGINT) AS archive_rows
FROM bfiles b LEFT JOIN k USING (batch_no) WINDOW w AS (ORDER BY b.batch_no)
