-- uses: scan_tariff_csv_files
SELECT * FROM tariff_lines UNION ALL BY NAME SELECT * FROM scan_tariff_csv_files
