-- continues returned_edits.sql
SELECT f.material_id, f.sent_class, l.manual_classification AS upstream_class, l.export_date AS checked_in,
  CASE WHEN l.material_id IS NULL THEN 'not_seen' WHEN l.manual_classification IS NULL OR trim(l.manual_classification) = '' THEN 'pending'
       WHEN l.manual_classification = f.sent_class THEN 'confirmed' ELSE 'different' END AS outcome
FROM finished f LEFT JOIN (
  SELECT b.material_id, b.export_date, b.manual_classification FROM clean b JOIN finished USING (material_id)
  WHERE b.export_date > sheet_date
  QUALIFY row_number() OVER (PARTITION BY b.material_id ORDER BY b.batch_no DESC) = 1
) l USING (material_id)
