, p AS (
  SELECT *, lag(batch_no) OVER w AS pb, lag(last_change) OVER w AS plc
  FROM clean WINDOW w AS (PARTITION BY material_id ORDER BY batch_no)
)
SELECT export_date, source_file,
       CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS "group",
       count(*) FILTER (WHERE pb IS NULL) AS new_items,
       count(*) FILTER (WHERE pb IS NOT NULL AND plc IS DISTINCT FROM last_change) AS changed_items
FROM p WHERE batch_no > 1 GROUP BY ALL HAVING new_items > 0 OR changed_items > 0
