SELECT * FROM export_rows WHERE source_file = (
  SELECT file_path FROM files WHERE is_export ORDER BY export_date DESC, modified_at DESC, file_path DESC LIMIT 1)
