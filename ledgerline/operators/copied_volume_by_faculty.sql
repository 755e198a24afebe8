SELECT CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS "group",
       count(*) AS items, coalesce(sum(pages), 0) AS pages, coalesce(sum(pages_x_students), 0) AS copied_volume,
       count(*) FILTER (WHERE pages_x_students IS NULL) AS without_volume
FROM clean WHERE batch_no = n_batches GROUP BY 1
