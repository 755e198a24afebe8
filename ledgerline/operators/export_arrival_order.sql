, r AS (SELECT *, row_number() OVER (ORDER BY modified_at, file_path) AS ar FROM files WHERE has_rows)
SELECT CAST(ar AS INTEGER) AS arrival_rank, file_path, export_date, modified_at,
       coalesce((SELECT max(b.export_date) FROM r b WHERE b.ar < r.ar) > export_date, false) AS late
FROM r
