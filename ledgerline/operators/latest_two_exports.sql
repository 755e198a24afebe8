SELECT CAST(n_batches - batch_no + 1 AS INTEGER) AS rank, source_file AS file_path, export_date FROM bfiles WHERE batch_no >= n_batches - 1
