-- Each treaty pair from the side of each of its two countries.
-- uses: treaty_pairs
SELECT year, country_a AS country_iso, country_b AS other, rta FROM treaty_pairs
UNION ALL
SELECT year, country_b, country_a, rta FROM treaty_pairs
