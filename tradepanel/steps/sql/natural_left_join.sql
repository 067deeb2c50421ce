-- uses: select_alias
SELECT * EXCLUDE (country_name_english)
FROM select_alias LEFT JOIN country_names ON country_name_english IS NOT DISTINCT FROM country1
