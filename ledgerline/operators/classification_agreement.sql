, cnt AS (SELECT sheet_file, count(*) AS n FROM sheet_edits GROUP BY sheet_file),
vs AS (
  SELECT f.file_path, f.folder, coalesce(c.n, 0) AS entry_rows,
    list_filter([CASE WHEN NOT f.file_path LIKE '%.xlsx' OR f.tabs IS NULL THEN 'not_workbook' END,
                 CASE WHEN f.file_path LIKE '%.xlsx' AND f.tabs IS NOT NULL AND NOT list_contains(f.tabs, 'Data entry') THEN 'no_entry_tab' END,
                 CASE WHEN coalesce(c.n, 0) = 0 THEN 'empty' END], lambda x: x IS NOT NULL) AS errors,
    coalesce(try_strptime(regexp_extract(f.file_path, '(\d{2}_\d{2}_\d{4})', 1), '%d_%m_%Y')::DATE, CAST(f.modified_at AS DATE)) AS sheet_date
  FROM sheet_files f LEFT JOIN cnt c ON c.sheet_file = f.file_path
),
valid AS (SELECT * FROM vs WHERE len(errors) = 0),
edits AS (SELECT e.*, v.folder, v.sheet_date FROM sheet_edits e JOIN valid v ON e.sheet_file = v.file_path WHERE e.material_id IS NOT NULL),
chosen AS (
  SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY (folder <> 'all_items') DESC, sheet_date DESC, sheet_file DESC,
    workflow_status DESC NULLS LAST, manual_classification DESC NULLS LAST, scope DESC NULLS LAST, remarks DESC NULLS LAST) = 1
),
arch AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY export_date, source_file) = 1),
cur AS (
  SELECT f.material_id, l.ml_prediction FROM arch f JOIN (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY batch_no DESC) = 1) l USING (material_id)
),
merged AS (
  SELECT a.material_id, a.faculty,
    coalesce(nullif(trim(c.workflow_status), ''), 'ToDo') AS workflow_status,
    coalesce(nullif(trim(c.manual_classification), ''), a.manual_classification) AS manual_classification,
    coalesce(nullif(trim(c.scope), ''), a.scope) AS scope,
    coalesce(nullif(trim(c.remarks), ''), a.remarks) AS remarks,
    c.sheet_file AS edit_sheet, c.sheet_date, c.workflow_status AS raw_status
  FROM arch a LEFT JOIN chosen c USING (material_id)
),
cls AS (
  SELECT *, CASE regexp_replace(lower(trim(raw_status)), '\s+', '', 'g') WHEN 'done' THEN 'done' WHEN 'inprogress' THEN 'in_progress'
                WHEN 'todo' THEN 'todo' ELSE 'unknown' END AS sc
  FROM merged
)
, lab AS (SELECT c.material_id, trim(c.manual_classification) AS label FROM chosen c JOIN arch USING (material_id)
  WHERE trim(c.manual_classification) IN ('open access', 'eigen materiaal - powerpoint', 'eigen materiaal - overig', 'lange overname', 'eigen materiaal - titelindicatie'))
SELECT cur.ml_prediction, lab.label AS manual_classification, count(*) AS items, coalesce(cur.ml_prediction = lab.label, false) AS agree
FROM lab JOIN cur USING (material_id) GROUP BY ALL
