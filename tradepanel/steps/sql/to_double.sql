-- uses: parsed_tariffs
SELECT raw.simple_average, typed.simple_average AS parsed
FROM tariff_lines raw JOIN (SELECT DISTINCT * FROM parsed_tariffs) typed USING (file_path, line_no)
