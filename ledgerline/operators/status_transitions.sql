, w AS (SELECT * FROM clean WHERE weekly_no IS NOT NULL),
p AS (SELECT status, lag(status) OVER x AS ps, lag(weekly_no) OVER x AS pw FROM w WINDOW x AS (PARTITION BY material_id ORDER BY weekly_no))
SELECT ps AS from_status, status AS to_status, count(*) AS transitions
FROM p WHERE pw IS NOT NULL AND ps IS DISTINCT FROM status GROUP BY ALL
