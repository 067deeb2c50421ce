-- uses: tariffs_with_current_reporter, hs_product_families
SELECT year, reporter_iso, family_id, count(*) AS n_observations, avg(simple_average) AS mean_rate
FROM (SELECT DISTINCT year, reporter_iso, nomen_code, product_code, simple_average
      FROM tariffs_with_current_reporter
      WHERE reporter_iso IS NOT NULL AND simple_average IS NOT NULL)
JOIN hs_product_families USING (nomen_code, product_code)
GROUP BY ALL
