-- uses: select_alias, resolve_country_names
SELECT d.*, country_iso AS code1
FROM select_alias d JOIN resolve_country_names ON country_name IS NOT DISTINCT FROM country1
