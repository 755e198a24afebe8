SELECT source_file, material_id, period FROM nrows
WHERE period IN ('2024-1A', '2024-1B', '2024-2A', '2024-2B', '2024-3', '2024-SEM1', '2024-SEM2', '2024-JAAR')
