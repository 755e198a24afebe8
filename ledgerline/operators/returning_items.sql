, w AS (SELECT * FROM clean WHERE weekly_no IS NOT NULL),
p AS (SELECT material_id, weekly_no, export_date, lag(weekly_no) OVER (PARTITION BY material_id ORDER BY weekly_no) AS pw FROM w),
wd AS (SELECT DISTINCT weekly_no, export_date FROM bfiles WHERE weekly_no IS NOT NULL)
SELECT p.material_id, p.export_date AS returned_on, wd.export_date AS absent_since, CAST(p.weekly_no - p.pw - 1 AS INTEGER) AS missed
FROM p JOIN wd ON wd.weekly_no = p.pw + 1 WHERE p.weekly_no - p.pw > 1
