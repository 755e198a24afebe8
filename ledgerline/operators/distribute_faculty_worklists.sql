, p AS (
  SELECT *, lag(batch_no) OVER w AS pb, lag(last_change) OVER w AS plc FROM clean WINDOW w AS (PARTITION BY material_id ORDER BY batch_no)
)
SELECT * EXCLUDE (export_date, batch_no, n_batches, weekly_no, n_weekly, date_source, modified_at, pb, plc),
  CASE WHEN pb IS NULL THEN 'new' ELSE 'changed' END AS change_type,
  CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS "group"
FROM p WHERE batch_no = n_batches AND (pb IS NULL OR plc IS DISTINCT FROM last_change)
