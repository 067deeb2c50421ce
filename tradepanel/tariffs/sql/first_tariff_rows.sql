-- uses: clean_tariffs
SELECT row_number() OVER (ORDER BY file_path, line_no) AS position,
       file_path, line_no, reporter_iso3, year, nomen_code, product_code, simple_average
FROM clean_tariffs
QUALIFY position <= 10
