SELECT product_code,
       regexp_replace(product_code, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g') AS trimmed
FROM tariff_lines
