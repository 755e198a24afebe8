, w AS (SELECT material_id, weekly_no, export_date, weekly_no - row_number() OVER (PARTITION BY material_id ORDER BY weekly_no) AS r
        FROM clean WHERE weekly_no IS NOT NULL)
SELECT material_id, min(export_date) AS run_start, max(export_date) AS run_end, CAST(count(*) AS INTEGER) AS exports
FROM w GROUP BY material_id, r
