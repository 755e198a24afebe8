SELECT coalesce(url, '') AS url, coalesce(workflow_status, '') AS workflow_status, coalesce(manual_classification, '') AS manual_classification,
       coalesce(scope, '') AS scope, coalesce(remarks, '') AS remarks, coalesce(ml_prediction, '') AS ml_prediction,
       CAST(material_id AS VARCHAR) AS material_id, coalesce(title, '') AS title, coalesce(owner, '') AS owner,
       coalesce(author, '') AS author, coalesce(department, '') AS department, coalesce(course_name, '') AS course_name
FROM clean WHERE batch_no = n_batches
