-- continues returned_edits.sql
SELECT c.material_id, c.sheet_file AS edit_sheet,
  CASE WHEN a.material_id IS NULL THEN 'unknown_item'
       WHEN coalesce(regexp_replace(lower(c.workflow_status), '\s+', '', 'g'), '') <> 'done' THEN 'not_done'
       WHEN f.material_id IS NULL THEN 'bad_classification' ELSE 'sent' END AS outcome
FROM chosen c LEFT JOIN arch a USING (material_id) LEFT JOIN finished f USING (material_id)
