, cnt AS (SELECT sheet_file, count(*) AS n FROM sheet_edits GROUP BY sheet_file),
valid AS (
  SELECT f.file_path, f.folder,
    coalesce(try_strptime(regexp_extract(f.file_path, '(\d{2}_\d{2}_\d{4})', 1), '%d_%m_%Y')::DATE, CAST(f.modified_at AS DATE)) AS sheet_date
  FROM sheet_files f JOIN cnt c ON c.sheet_file = f.file_path
  WHERE f.file_path LIKE '%.xlsx' AND f.tabs IS NOT NULL AND list_contains(f.tabs, 'Data entry')
),
chosen AS (
  SELECT e.*, v.folder, v.sheet_date FROM sheet_edits e JOIN valid v ON e.sheet_file = v.file_path WHERE e.material_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY e.material_id ORDER BY (v.folder <> 'all_items') DESC, v.sheet_date DESC, e.sheet_file DESC,
    e.workflow_status DESC NULLS LAST, e.manual_classification DESC NULLS LAST, e.scope DESC NULLS LAST, e.remarks DESC NULLS LAST) = 1
)
SELECT material_id, nullif(trim(workflow_status), '') AS workflow_status, nullif(trim(manual_classification), '') AS manual_classification,
       sheet_file AS edit_sheet FROM chosen
