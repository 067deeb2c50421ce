-- uses: treaty_pairs, tariff_rates
WITH gaps AS (
    SELECT p.year, country_a, country_b,
           CASE WHEN abs(a.rate - b.rate) > 1e-9 THEN abs(a.rate - b.rate) ELSE 0 END AS gap
    FROM treaty_pairs p
    JOIN tariff_rates a ON a.year = p.year AND a.reporter_iso = country_a
    JOIN tariff_rates b
      ON b.year = p.year AND b.reporter_iso = country_b AND b.commodity_code = a.commodity_code
    WHERE rta = 1
)
SELECT year, country_a, country_b, count(*) AS n_products, avg(gap) AS mean_gap,
       count(*) FILTER (gap = 0) / count(*) AS equal_share
FROM gaps
GROUP BY ALL
