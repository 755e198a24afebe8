, w AS (SELECT * FROM clean WHERE weekly_no IS NOT NULL),
wd AS (SELECT weekly_no, export_date FROM bfiles WHERE weekly_no IS NOT NULL),
p AS (
  SELECT *, lag(weekly_no) OVER x AS pw, lag(last_change) OVER x AS plc
  FROM w WINDOW x AS (PARTITION BY material_id ORDER BY weekly_no)
)
SELECT wd.export_date,
  (SELECT count(*) FROM p WHERE p.weekly_no = wd.weekly_no) AS items,
  (SELECT count(*) FROM p WHERE p.weekly_no = wd.weekly_no AND pw IS NULL) AS new_items,
  (SELECT count(*) FROM p WHERE p.weekly_no = wd.weekly_no AND pw IS NOT NULL AND plc IS DISTINCT FROM last_change) AS changed_items,
  (SELECT count(*) FROM w a WHERE a.weekly_no = wd.weekly_no - 1
     AND NOT EXISTS (SELECT 1 FROM w b WHERE b.material_id = a.material_id AND b.weekly_no = wd.weekly_no)) AS disappeared,
  (SELECT count(*) FROM p WHERE p.weekly_no = wd.weekly_no AND pw < weekly_no - 1) AS returned
FROM wd
