-- The treaty panel with the time at which each row was recorded.
-- uses: resolve_country_names
SELECT year, a.country_iso AS country1, b.country_iso AS country2,
       at_least_one_valid_treaty AS rta, recorded_at
FROM treaty_dyads d
JOIN resolve_country_names a ON a.country_name IS NOT DISTINCT FROM d.country1
JOIN resolve_country_names b ON b.country_name IS NOT DISTINCT FROM d.country2
WHERE year >= 2002 AND at_least_one_valid_treaty IS NOT NULL
  AND a.country_iso IS NOT NULL AND b.country_iso IS NOT NULL
