-- uses: clean_tariffs
SELECT * EXCLUDE (file_path, line_no, received_at, reporter_iso_n) FROM clean_tariffs
