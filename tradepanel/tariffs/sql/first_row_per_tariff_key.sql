-- uses: clean_tariffs
SELECT year, reporter_iso3, nomen_code, product_code,
       * EXCLUDE (year, reporter_iso3, nomen_code, product_code)
FROM clean_tariffs
QUALIFY row_number() OVER (PARTITION BY year, reporter_iso3, nomen_code, product_code
                           ORDER BY received_at, file_path, line_no) = 1
