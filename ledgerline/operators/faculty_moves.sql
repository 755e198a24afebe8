, g AS (SELECT material_id, batch_no, CASE WHEN faculty IS NULL OR faculty = '' THEN 'no_faculty_found' ELSE faculty END AS grp FROM clean),
p AS (SELECT *, lag(grp) OVER (PARTITION BY material_id ORDER BY batch_no) AS pg FROM g)
SELECT material_id, list_sort(list_distinct(list(grp))) AS groups,
       CAST(count(*) FILTER (WHERE pg IS NOT NULL AND pg <> grp) AS INTEGER) AS changes
FROM p GROUP BY material_id HAVING count(DISTINCT grp) > 1
