-- continues returned_edits.sql
SELECT CASE WHEN a.faculty IS NULL OR a.faculty = '' THEN 'no_faculty_found' ELSE a.faculty END AS "group", material_id, a.period,
  coalesce(nullif(trim(c.workflow_status), ''), 'ToDo') AS workflow_status,
  coalesce(nullif(trim(c.manual_classification), ''), a.manual_classification) AS manual_classification,
  coalesce(nullif(trim(c.scope), ''), a.scope) AS scope, coalesce(nullif(trim(c.remarks), ''), a.remarks) AS remarks,
  material_id IN (SELECT material_id FROM finished) AS finished
FROM arch a LEFT JOIN chosen c USING (material_id)
WHERE a.period IN ('2023-1A', '2023-1B', '2023-2A', '2023-2B', '2023-3', '2023-SEM1', '2023-SEM2', '2023-JAAR')
