-- The two import sheets differ only in the worksheets they use.
, cnt AS (SELECT sheet_file, count(*) AS n FROM sheet_edits GROUP BY sheet_file),
edits AS (
  SELECT e.*, f.folder, f.modified_at AS saved_at,
    coalesce(try_strptime(regexp_extract(f.file_path, '(\d{2}_\d{2}_\d{4})', 1), '%d_%m_%Y')::DATE, CAST(f.modified_at AS DATE)) AS sheet_date
  FROM sheet_edits e JOIN sheet_files f ON e.sheet_file = f.file_path
  WHERE e.material_id IS NOT NULL AND f.file_path LIKE '%.xlsx' AND list_contains(f.tabs, 'Data entry')
),
used AS (SELECT 1 AS now, * FROM edits UNION ALL SELECT 0, * FROM edits WHERE saved_at < TIMESTAMP '2025-01-01'),
chosen AS (
  SELECT * FROM used QUALIFY row_number() OVER (PARTITION BY now, material_id ORDER BY (folder <> 'all_items') DESC, sheet_date DESC, sheet_file DESC,
    workflow_status DESC NULLS LAST, manual_classification DESC NULLS LAST, scope DESC NULLS LAST, remarks DESC NULLS LAST) = 1
),
arch AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY batch_no) = 1),
sheet AS (
  SELECT c.now, a.material_id, trim(c.manual_classification) AS class, coalesce(nullif(trim(c.scope), ''), a.scope) AS scope,
    coalesce(nullif(trim(c.remarks), ''), a.remarks) AS remarks
  FROM chosen c JOIN arch a USING (material_id)
  WHERE regexp_replace(lower(c.workflow_status), '\s+', '', 'g') = 'done'
    AND trim(c.manual_classification) IN ('open access', 'eigen materiaal - powerpoint', 'eigen materiaal - overig', 'lange overname', 'eigen materiaal - titelindicatie')
)
SELECT coalesce(b.material_id, n.material_id) AS material_id,
  CASE WHEN b.material_id IS NULL THEN 'new' WHEN n.material_id IS NULL THEN 'taken_back' ELSE 'corrected' END AS change,
  b.class AS sent_class, n.class AS present_class
FROM (SELECT * FROM sheet WHERE now = 0) b FULL JOIN (SELECT * FROM sheet WHERE now = 1) n USING (material_id)
WHERE b.material_id IS NULL OR n.material_id IS NULL OR (b.class, coalesce(b.scope, chr(0)), coalesce(b.remarks, chr(0))) <> (n.class, coalesce(n.scope, chr(0)), coalesce(n.remarks, chr(0)))
