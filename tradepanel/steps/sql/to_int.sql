-- uses: parsed_tariffs
SELECT raw.year, typed.year AS parsed
FROM tariff_lines raw JOIN (SELECT DISTINCT * FROM parsed_tariffs) typed USING (file_path, line_no)
