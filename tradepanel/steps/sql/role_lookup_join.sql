-- uses: select_alias
SELECT d.*, a.country_iso AS code1, b.country_iso AS code2
FROM select_alias d
LEFT JOIN country_names a ON a.country_name_english IS NOT DISTINCT FROM country1
LEFT JOIN country_names b ON b.country_name_english IS NOT DISTINCT FROM country2
