, w AS (SELECT * FROM clean WHERE weekly_no IS NOT NULL),
p AS (
  SELECT *, lag(weekly_no) OVER x AS pw,
    (lag(classification) OVER x IS DISTINCT FROM classification OR lag(ml_prediction) OVER x IS DISTINCT FROM ml_prediction
     OR lag(manual_classification) OVER x IS DISTINCT FROM manual_classification
     OR lag(last_change) OVER x IS DISTINCT FROM last_change OR lag(status) OVER x IS DISTINCT FROM status) AS d
  FROM w WINDOW x AS (PARTITION BY material_id ORDER BY weekly_no)
)
SELECT material_id, min(export_date) AS first_seen, max(export_date) AS last_seen,
       CAST(count(*) AS INTEGER) AS exports_present,
       CAST(1 + count(*) FILTER (WHERE pw IS NOT NULL AND d) AS INTEGER) AS versions,
       coalesce(bool_or(status = 'Deleted'), false) AS ever_deleted,
       bool_or(weekly_no = n_weekly) AS in_last
FROM p GROUP BY material_id
