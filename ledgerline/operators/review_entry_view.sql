SELECT url, workflow_status, manual_classification, scope, remarks, ml_prediction, material_id, title, owner, author, department, course_name
FROM clean WHERE batch_no = n_batches
