-- uses: parsed_tariffs
SELECT * FROM parsed_tariffs WHERE year >= 2002
