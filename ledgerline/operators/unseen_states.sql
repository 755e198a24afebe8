SELECT c.material_id, c.classification, c.ml_prediction, c.manual_classification, c.last_change, c.status
FROM clean c WHERE c.batch_no = c.n_batches AND NOT EXISTS (
  SELECT 1 FROM clean e WHERE e.material_id = c.material_id AND e.batch_no < c.batch_no
   AND e.classification IS NOT DISTINCT FROM c.classification AND e.ml_prediction IS NOT DISTINCT FROM c.ml_prediction
   AND e.manual_classification IS NOT DISTINCT FROM c.manual_classification
   AND e.last_change IS NOT DISTINCT FROM c.last_change AND e.status IS NOT DISTINCT FROM c.status)
