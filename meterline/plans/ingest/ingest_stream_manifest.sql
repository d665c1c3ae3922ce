SELECT DISTINCT file_path AS filename, TIMESTAMP '2024-03-11 03:15:00' AS load_date FROM record_lines
