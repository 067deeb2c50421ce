-- uses: resolve_country_names, suggest_country_aliases, folded_country_names
WITH added AS (
    SELECT DISTINCT folded_name, country_iso AS new_iso
    FROM suggest_country_aliases JOIN folded_country_names ON name = country_name
), names AS (
    SELECT country_name, coalesce(new_iso, country_iso) AS iso,
           count(country_iso) OVER (PARTITION BY country_name) = 0 AS was_unknown
    FROM resolve_country_names LEFT JOIN added USING (folded_name)
)
SELECT year, a.iso AS country1, b.iso AS country2, at_least_one_valid_treaty AS rta,
       a.was_unknown OR b.was_unknown AS recovered
FROM treaty_dyads d
JOIN names a ON a.country_name IS NOT DISTINCT FROM d.country1
JOIN names b ON b.country_name IS NOT DISTINCT FROM d.country2
WHERE year >= 2002 AND at_least_one_valid_treaty IS NOT NULL
  AND a.iso IS NOT NULL AND b.iso IS NOT NULL
