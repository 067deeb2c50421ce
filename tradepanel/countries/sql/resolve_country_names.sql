-- uses: folded_country_names, default_aliases
SELECT m.country_name, f.folded_name,
       coalesce(a.country_iso, d.country_iso, r.country_iso) AS country_iso,
       CASE WHEN coalesce(a.country_iso, d.country_iso) IS NOT NULL THEN 'alias'
            WHEN r.country_iso IS NOT NULL THEN 'name'
            ELSE 'none'
       END AS resolved_by
FROM (SELECT country1 AS country_name FROM treaty_dyads UNION SELECT country2 FROM treaty_dyads) m
LEFT JOIN folded_country_names f ON f.name = m.country_name
LEFT JOIN country_aliases a ON a.folded_name = f.folded_name
LEFT JOIN default_aliases d ON d.folded_name = f.folded_name
LEFT JOIN country_names r ON r.country_name_english IS NOT DISTINCT FROM m.country_name
