-- A shortest chain has fewer links than its year has countries, which ends the recursion.
-- uses: treaty_sides
WITH RECURSIVE countries AS (
    SELECT year, country_iso, sum(rta) AS n_links, count(*) OVER (PARTITION BY year) AS n_countries
    FROM treaty_sides
    GROUP BY year, country_iso
), hubs AS (
    SELECT year, country_iso AS hub_iso, n_countries FROM countries
    WHERE n_links > 0
    QUALIFY row_number() OVER (PARTITION BY year ORDER BY n_links DESC, country_iso) = 1
), walks (year, country_iso, hops, n_countries) AS (
    SELECT year, hub_iso, 0, n_countries FROM hubs
    UNION
    SELECT year, other, hops + 1, n_countries
    FROM walks JOIN treaty_sides USING (year, country_iso)
    WHERE rta = 1 AND hops + 1 < n_countries
)
SELECT year, country_iso, hub_iso, min(hops) AS hops
FROM countries JOIN hubs USING (year) LEFT JOIN walks USING (year, country_iso)
GROUP BY ALL
