SELECT country_code, lower(iso3_digit_alpha) AS iso3_digit_alpha FROM country_codes
