SELECT file_path, sum(strlen(line) + 1)::BIGINT AS size_bytes FROM input_lines GROUP BY ALL
