SELECT n.department, coalesce(m.faculty, 'Unmapped') AS faculty, count(*) AS rows
FROM nrows n LEFT JOIN department_map m ON n.department = m.department GROUP BY ALL
