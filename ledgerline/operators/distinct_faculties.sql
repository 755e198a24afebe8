SELECT faculty, count(*) AS rows FROM prepared GROUP BY faculty
