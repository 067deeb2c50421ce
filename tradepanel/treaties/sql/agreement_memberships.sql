-- uses: resolve_country_names, treaty_pairs
WITH parts AS (
    SELECT d.year, p.country_a, p.country_b, unnest(string_split(treaty_titles, ';')) AS part
    FROM treaty_dyads d
    JOIN resolve_country_names a ON a.country_name IS NOT DISTINCT FROM d.country1
    JOIN resolve_country_names b ON b.country_name IS NOT DISTINCT FROM d.country2
    JOIN treaty_pairs p ON p.year = d.year AND p.country_a = least(a.country_iso, b.country_iso)
                       AND p.country_b = greatest(a.country_iso, b.country_iso)
    WHERE at_least_one_valid_treaty = 1 AND p.rta = 1
), members AS (
    SELECT regexp_replace(part, '^[\s\x0B\x{85}\pZ]+|[\s\x0B\x{85}\pZ]+$', '', 'g') AS title, year,
           unnest([country_a, country_b]) AS country_iso, unnest([country_b, country_a]) AS partner
    FROM parts
), runs AS (
    SELECT title, country_iso, min(year) AS first_year, max(year) AS last_year,
           count(DISTINCT partner) AS n_partners
    FROM (SELECT *, year - dense_rank() OVER (PARTITION BY title, country_iso ORDER BY year) AS run
          FROM members WHERE title <> '')
    GROUP BY title, country_iso, run
)
SELECT *, CASE first_year WHEN min(first_year) OVER (PARTITION BY title) THEN 'initial'
                          WHEN min(first_year) OVER (PARTITION BY title, country_iso) THEN 'accession'
                          ELSE 'return' END AS entry
FROM runs
