-- continues returned_edits.sql
, listed AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY modified_at, source_file) = 1
)
SELECT CASE WHEN l.faculty = '' THEN 'no_faculty_found' ELSE l.faculty END AS "group", CAST(l.modified_at AS DATE) AS added_to_sheet_on,
  l.* EXCLUDE (export_date, batch_no, n_batches, weekly_no, n_weekly, date_source, modified_at)
    REPLACE (coalesce(nullif(trim(c.workflow_status), ''), l.workflow_status) AS workflow_status,
             coalesce(nullif(trim(c.manual_classification), ''), l.manual_classification) AS manual_classification,
             coalesce(nullif(trim(c.scope), ''), l.scope) AS scope, coalesce(nullif(trim(c.remarks), ''), l.remarks) AS remarks),
  c.sheet_file AS edit_sheet
FROM listed l LEFT JOIN chosen c USING (material_id)
