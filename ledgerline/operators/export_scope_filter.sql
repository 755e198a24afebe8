SELECT source_file, material_id, period, classification FROM nrows
WHERE starts_with(period, '2024-') AND classification = 'lange overname'
