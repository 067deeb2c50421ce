-- uses: scan_tariff_csv_files
SELECT *, string_split(file_path, '/')[-1] AS file_name FROM scan_tariff_csv_files
