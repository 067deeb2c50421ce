-- uses: clean_tariffs
SELECT DISTINCT reporter_iso3 FROM clean_tariffs
