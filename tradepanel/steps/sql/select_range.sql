SELECT * EXCLUDE (file_path, line_no, received_at, rate_note) FROM tariff_lines
