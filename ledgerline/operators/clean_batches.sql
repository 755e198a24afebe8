-- Clean export batches in export order, as plain SQL over the input tables.
-- Used by tests as an independent statement of the batch definition; each query's own
-- SQL continues this WITH list.
WITH
files AS (
  SELECT f.file_path, f.file_name, f.modified_at,
         try_strptime(regexp_extract(f.file_name, '^export_(\d{2}_\d{2}_\d{4})\.[^./]+$', 1), '%d_%m_%Y')::DATE AS name_date,
         coalesce(try_strptime(regexp_extract(f.file_name, '^export_(\d{2}_\d{2}_\d{4})\.[^./]+$', 1), '%d_%m_%Y')::DATE,
                  CAST(f.modified_at AS DATE)) AS export_date,
         CASE WHEN try_strptime(regexp_extract(f.file_name, '^export_(\d{2}_\d{2}_\d{4})\.[^./]+$', 1), '%d_%m_%Y') IS NOT NULL
              THEN 'name' ELSE 'modified' END AS date_source,
         ((f.file_name LIKE '%.xlsx' OR f.file_name LIKE '%.csv') AND NOT starts_with(f.file_name, '~$')) AS is_export,
         f.file_path IN (SELECT source_file FROM export_rows) AS has_rows
  FROM export_files f
),
bfiles AS (
  SELECT file_path AS source_file, export_date, date_source, modified_at,
         row_number() OVER (ORDER BY export_date, file_path) AS batch_no,
         count(*) OVER () AS n_batches,
         CASE WHEN date_source = 'name' THEN row_number() OVER (PARTITION BY date_source = 'name' ORDER BY export_date, file_path) END AS weekly_no,
         sum(CASE WHEN date_source = 'name' THEN 1 ELSE 0 END) OVER () AS n_weekly
  FROM files WHERE has_rows
),
nrows AS (
  SELECT * REPLACE (
    CASE WHEN source_file LIKE '%.csv' AND period IN ('-', '', 'NA', 'None') THEN NULL ELSE period END AS period,
    CASE WHEN source_file LIKE '%.csv' AND department IN ('-', '', 'NA', 'None') THEN NULL ELSE department END AS department,
    CASE WHEN source_file LIKE '%.csv' AND course_code IN ('-', '', 'NA', 'None') THEN NULL ELSE course_code END AS course_code,
    CASE WHEN source_file LIKE '%.csv' AND course_name IN ('-', '', 'NA', 'None') THEN NULL ELSE course_name END AS course_name,
    CASE WHEN source_file LIKE '%.csv' AND url IN ('-', '', 'NA', 'None') THEN NULL ELSE url END AS url,
    CASE WHEN source_file LIKE '%.csv' AND filename IN ('-', '', 'NA', 'None') THEN NULL ELSE filename END AS filename,
    CASE WHEN source_file LIKE '%.csv' AND title IN ('-', '', 'NA', 'None') THEN NULL ELSE title END AS title,
    CASE WHEN source_file LIKE '%.csv' AND owner IN ('-', '', 'NA', 'None') THEN NULL ELSE owner END AS owner,
    CASE WHEN source_file LIKE '%.csv' AND filetype IN ('-', '', 'NA', 'None') THEN NULL ELSE filetype END AS filetype,
    CASE WHEN source_file LIKE '%.csv' AND classification IN ('-', '', 'NA', 'None') THEN NULL ELSE classification END AS classification,
    CASE WHEN source_file LIKE '%.csv' AND status IN ('-', '', 'NA', 'None') THEN NULL ELSE status END AS status,
    CASE WHEN source_file LIKE '%.csv' AND ml_prediction IN ('-', '', 'NA', 'None') THEN NULL ELSE ml_prediction END AS ml_prediction,
    CASE WHEN source_file LIKE '%.csv' AND manual_classification IN ('-', '', 'NA', 'None') THEN NULL ELSE manual_classification END AS manual_classification,
    CASE WHEN source_file LIKE '%.csv' AND scope IN ('-', '', 'NA', 'None') THEN NULL ELSE scope END AS scope,
    CASE WHEN source_file LIKE '%.csv' AND remarks IN ('-', '', 'NA', 'None') THEN NULL ELSE remarks END AS remarks,
    CASE WHEN source_file LIKE '%.csv' AND isbn IN ('-', '', 'NA', 'None') THEN NULL ELSE isbn END AS isbn,
    CASE WHEN source_file LIKE '%.csv' AND doi IN ('-', '', 'NA', 'None') THEN NULL ELSE doi END AS doi,
    CASE WHEN source_file LIKE '%.csv' AND publisher IN ('-', '', 'NA', 'None') THEN NULL ELSE publisher END AS publisher,
    CASE WHEN source_file LIKE '%.csv' AND infringement IN ('-', '', 'NA', 'None') THEN NULL ELSE infringement END AS infringement,
    CASE WHEN source_file LIKE '%.csv' AND author IN ('-', '', 'NA', 'None') THEN NULL ELSE author END AS author,
    CASE WHEN source_file LIKE '%.csv' AND language IN ('-', '', 'NA', 'None') THEN NULL ELSE language END AS language
  ) FROM export_rows
),
drows AS (
  SELECT DISTINCT * FROM nrows WHERE material_id IS NOT NULL
),
ver AS (
  SELECT *, count(*) OVER (PARTITION BY source_file, material_id) AS n_versions FROM drows
),
prepared AS (
  SELECT d.*, coalesce(m.faculty, 'Unmapped') AS faculty, b.export_date AS retrieved_on,
         'ToDo' AS workflow_status
  FROM drows d
  LEFT JOIN department_map m ON d.department = m.department
  LEFT JOIN bfiles b ON d.source_file = b.source_file
),
clean AS (
  SELECT v.* EXCLUDE (n_versions), coalesce(m.faculty, 'Unmapped') AS faculty,
         b.export_date AS retrieved_on, 'ToDo' AS workflow_status,
         b.export_date, b.batch_no, b.n_batches, b.weekly_no, b.n_weekly, b.date_source, b.modified_at
  FROM ver v
  JOIN bfiles b ON v.source_file = b.source_file
  LEFT JOIN department_map m ON v.department = m.department
  WHERE v.n_versions = 1
)
