-- continues returned_edits.sql
, items AS (
  SELECT CASE WHEN c.faculty = '' THEN 'no_faculty_found' ELSE c.faculty END AS grp, c.department, c.estimated_cost AS given,
    coalesce(c.estimated_cost, 0) AS cost, f.sent_class
  FROM clean c LEFT JOIN finished f USING (material_id)
  WHERE c.batch_no = c.n_batches AND c.classification = 'lange overname'
),
levels AS (
  SELECT 'all' AS level, NULL AS grp, NULL AS department, given, cost, sent_class FROM items
  UNION ALL SELECT 'group', grp, NULL, given, cost, sent_class FROM items
  UNION ALL SELECT 'department', grp, department, given, cost, sent_class FROM items
)
SELECT level, grp AS "group", department, count(*) AS items, count(*) - count(given) AS without_cost, sum(cost) AS total_cost,
  coalesce(sum(cost) FILTER (sent_class = 'lange overname'), 0) AS confirmed_cost,
  coalesce(sum(cost) FILTER (sent_class <> 'lange overname'), 0) AS cleared_cost,
  coalesce(sum(cost) FILTER (sent_class IS NULL), 0) AS open_cost
FROM levels GROUP BY level, grp, department
