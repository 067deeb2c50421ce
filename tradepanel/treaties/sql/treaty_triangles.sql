-- uses: treaty_sides
WITH links AS (
    SELECT * FROM treaty_sides WHERE rta = 1
), triangles AS (
    SELECT a.year, a.country_iso, count(*) AS n
    FROM links a
    JOIN links b ON b.year = a.year AND b.country_iso = a.country_iso AND a.other < b.other
    JOIN links c ON c.year = a.year AND c.country_iso = a.other AND c.other = b.other
    GROUP BY ALL
)
SELECT year, country_iso, n_partners, coalesce(n, 0) AS n_triangles,
       coalesce(n, 0) / nullif(n_partners * (n_partners - 1) / 2, 0) AS clustering
FROM (SELECT year, country_iso, count(*) AS n_partners FROM links GROUP BY ALL)
LEFT JOIN triangles USING (year, country_iso)
