SELECT file_path, export_date, date_source, is_export, has_rows FROM files
