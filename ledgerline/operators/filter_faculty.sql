SELECT source_file, material_id, department, faculty FROM prepared WHERE faculty = 'FHS'
