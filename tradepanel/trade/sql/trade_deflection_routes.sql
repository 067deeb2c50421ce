-- uses: tariff_rates, treaty_pairs, imports_hs12
WITH cheaper AS (
    SELECT r.year, importer, r.commodity_code, r.rate, exporter,
           min(o.rate) OVER (PARTITION BY r.year, importer, r.commodity_code) AS lowest_rate,
           o.rate AS their_rate
    FROM (SELECT year, unnest([country_a, country_b]) AS importer,
                 unnest([country_b, country_a]) AS exporter
          FROM treaty_pairs WHERE rta = 1) p
    JOIN tariff_rates r ON r.year = p.year AND r.reporter_iso = importer
    JOIN tariff_rates o ON o.year = p.year AND o.reporter_iso = exporter
                       AND o.commodity_code = r.commodity_code
    WHERE r.rate - o.rate > 1e-9
)
SELECT year, importer, commodity_code, rate, count(*) AS n_cheaper, lowest_rate,
       min(exporter) FILTER (their_rate - lowest_rate <= 1e-9) AS via_iso,
       coalesce(sum(import_value), 0) AS exposed_imports
FROM cheaper LEFT JOIN imports_hs12 USING (year, importer, exporter, commodity_code)
GROUP BY year, importer, commodity_code, rate, lowest_rate
