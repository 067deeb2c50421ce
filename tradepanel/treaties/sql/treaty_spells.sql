-- uses: treaty_pairs
WITH spells AS (
    SELECT country_a, country_b, min(year) AS first_year, max(year) AS last_year
    FROM (SELECT *,
                 year - row_number() OVER (PARTITION BY country_a, country_b ORDER BY year) AS run
          FROM treaty_pairs WHERE rta = 1)
    GROUP BY country_a, country_b, run
)
SELECT country_a, country_b, first_year, last_year,
       bool_or(year = first_year - 1) AS start_seen, bool_or(year - 1 = last_year) AS end_seen
FROM spells JOIN treaty_pairs USING (country_a, country_b)
GROUP BY country_a, country_b, first_year, last_year
