, f AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY batch_no) = 1),
gl AS (SELECT CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS g, * FROM f),
li AS (SELECT CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS g, * FROM clean WHERE batch_no = n_batches),
allg AS (SELECT g FROM gl UNION SELECT g FROM li)
SELECT allg.g AS "group",
  (SELECT count(*) FROM gl WHERE gl.g = allg.g AND gl.batch_no < gl.n_batches) AS listed_before,
  (SELECT count(*) FROM li WHERE li.g = allg.g) AS incoming,
  (SELECT count(*) FROM gl WHERE gl.g = allg.g AND gl.batch_no = gl.n_batches) AS added,
  (SELECT count(*) FROM gl WHERE gl.g = allg.g AND gl.batch_no = gl.n_batches) = 0 AS nothing_added
FROM allg
