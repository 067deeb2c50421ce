-- uses: scan_tariff_csv_files
SELECT f.file_path,
       lower(list_filter(string_split(string_split(f.file_path, '/')[-1], '_')[2:-2],
                         lambda token: token <> '')[-1]) AS reporter_iso3,
       count(r.file_path) AS n_records,
       count(*) FILTER (TRY_CAST(trunc(TRY_CAST(
           regexp_extract(year, '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE
       )) AS INTEGER) >= 2002) AS n_loaded
FROM tariff_files f LEFT JOIN scan_tariff_csv_files r ON r.file_path = f.file_path
WHERE ends_with(f.file_path, 'CSV')
GROUP BY f.file_path
