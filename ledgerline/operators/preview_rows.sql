SELECT material_id, title, faculty, status FROM clean WHERE batch_no = n_batches ORDER BY material_id LIMIT 5
