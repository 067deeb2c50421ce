-- uses: folded_country_names
SELECT 'repeated_name' AS check_name, country_name_english AS subject
FROM country_names GROUP BY country_name_english HAVING count(*) > 1
UNION
SELECT 'missing_code', country_name_english FROM country_names WHERE country_iso IS NULL
UNION
SELECT 'alias_overrides', a.folded_name
FROM country_aliases a
JOIN folded_country_names f USING (folded_name)
JOIN country_names r ON r.country_name_english = f.name AND r.country_iso <> a.country_iso
UNION
SELECT 'alias_unknown_code', folded_name
FROM country_aliases ANTI JOIN country_names USING (country_iso)
