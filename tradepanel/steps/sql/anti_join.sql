-- uses: clean_tariffs, lower_case_country_codes
SELECT * FROM clean_tariffs
ANTI JOIN lower_case_country_codes ON iso3_digit_alpha IS NOT DISTINCT FROM reporter_iso3
