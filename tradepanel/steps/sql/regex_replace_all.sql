SELECT product_code, regexp_replace(product_code, '[^0-9]', '', 'g') AS digits FROM tariff_lines
