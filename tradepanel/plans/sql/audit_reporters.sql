-- uses: clean_tariffs, lower_case_country_codes, reporter_universe
SELECT 'country_codes' AS check_name, reporter_iso3
FROM clean_tariffs
ANTI JOIN lower_case_country_codes ON iso3_digit_alpha IS NOT DISTINCT FROM reporter_iso3
UNION
SELECT 'trade_reporters', reporter_iso3
FROM clean_tariffs
ANTI JOIN reporter_universe ON reporter_iso IS NOT DISTINCT FROM reporter_iso3
