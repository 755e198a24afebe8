, f AS (
  SELECT CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS g, batch_no
  FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY export_date, source_file) = 1
), grid AS (
  SELECT g, b.batch_no, b.source_file FROM (SELECT g, min(batch_no) AS m FROM f GROUP BY g) x JOIN bfiles b ON b.batch_no >= x.m
), c AS (
  SELECT grid.g, grid.batch_no, grid.source_file, (SELECT count(*) FROM f WHERE f.g = grid.g AND f.batch_no = grid.batch_no) AS added,
         (SELECT count(*) FROM f WHERE f.g = grid.g AND f.batch_no <= grid.batch_no) AS listed_after
  FROM grid
)
SELECT g AS "group", source_file, listed_after - added AS listed_before, added, listed_after FROM c
