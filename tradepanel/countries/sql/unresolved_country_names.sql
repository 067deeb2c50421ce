-- uses: resolve_country_names
SELECT country_name, count(*) AS n_mentions, min(year) AS first_year, max(year) AS last_year
FROM (SELECT year, unnest([country1, country2]) AS country_name FROM treaty_dyads) m
WHERE NOT EXISTS (SELECT 1 FROM resolve_country_names r
                  WHERE r.country_name IS NOT DISTINCT FROM m.country_name
                    AND r.country_iso IS NOT NULL)
GROUP BY country_name
