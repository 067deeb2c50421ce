SELECT year, reporter_iso_n, product_code, * EXCLUDE (year, reporter_iso_n, product_code)
FROM tariff_lines
