SELECT * FROM nrows WHERE source_file LIKE '%.csv'
