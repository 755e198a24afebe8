SELECT a.material_id FROM clean a JOIN clean b ON a.material_id = b.material_id
WHERE a.batch_no = a.n_batches AND b.batch_no = b.n_batches - 1
