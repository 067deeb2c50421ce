-- uses: resolve_country_names, treaty_panel
WITH resolved AS (
    SELECT DISTINCT country_name, true AS found FROM resolve_country_names
    WHERE country_iso IS NOT NULL
), outcomes AS (
    SELECT year,
           CASE WHEN year IS NULL THEN 'no_year'
                WHEN year < 2002 THEN 'early_year'
                WHEN at_least_one_valid_treaty IS NULL THEN 'no_flag'
                WHEN a.found AND b.found THEN 'kept'
                ELSE 'unresolved'
           END AS outcome,
           count(*) AS n_input_rows
    FROM treaty_dyads
    LEFT JOIN resolved a ON a.country_name IS NOT DISTINCT FROM country1
    LEFT JOIN resolved b ON b.country_name IS NOT DISTINCT FROM country2
    GROUP BY ALL
)
SELECT *, (SELECT count(*) FROM treaty_panel p WHERE p.year = o.year AND o.outcome = 'kept')
              AS n_panel_rows
FROM outcomes o
