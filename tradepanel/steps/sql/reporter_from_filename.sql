-- uses: parsed_tariffs
SELECT file_path, reporter_iso3 FROM parsed_tariffs
