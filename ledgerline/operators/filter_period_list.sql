SELECT source_file, material_id, period FROM nrows WHERE period IN ('2024-1A', '2024-SEM1')
