-- Every tariff line with typed numbers and the reporter from its file name.
-- uses: trimmed_tariff_lines
WITH numbers AS (
    SELECT file_path, line_no, received_at, nomen_code, product_code, rate_note,
           TRY_CAST(regexp_extract(COLUMNS('_iso_n$|^year$|_rates?$|_average$|_lines$'),
                                   '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') AS DOUBLE)
    FROM trimmed_tariff_lines
)
SELECT file_path, line_no, received_at, nomen_code,
       lower(list_filter(string_split(string_split(file_path, '/')[-1], '_')[2:-2],
                         lambda token: token <> '')[-1]) AS reporter_iso3,
       TRY_CAST(trunc(reporter_iso_n) AS INTEGER) AS reporter_iso_n,
       TRY_CAST(trunc(year) AS INTEGER) AS year,
       product_code,
       nullif(nullif(COLUMNS('_rates?$|_average$|_lines$'), 'inf'::DOUBLE), '-inf'::DOUBLE),
       rate_note
FROM numbers
