, prev AS (
  SELECT c.material_id, c.last_change, c.status,
         (SELECT e.last_change FROM clean e WHERE e.material_id = c.material_id AND e.batch_no < c.batch_no ORDER BY e.batch_no DESC LIMIT 1) AS p_lc,
         (SELECT e.status FROM clean e WHERE e.material_id = c.material_id AND e.batch_no < c.batch_no ORDER BY e.batch_no DESC LIMIT 1) AS p_st,
         EXISTS (SELECT 1 FROM clean e WHERE e.material_id = c.material_id AND e.batch_no < c.batch_no) AS known
  FROM clean c WHERE c.batch_no = c.n_batches
)
SELECT material_id, p_lc AS previous_last_change, last_change, p_st AS previous_status, status
FROM prev WHERE known AND last_change IS DISTINCT FROM p_lc
