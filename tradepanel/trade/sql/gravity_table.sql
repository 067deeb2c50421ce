-- uses: imports_hs12, treaty_sides, tariff_rates
SELECT i.*, coalesce(s.rta, 0) AS rta, s.rta IS NOT NULL AS rta_observed, r.rate AS mfn_rate
FROM imports_hs12 i
LEFT JOIN treaty_sides s ON s.year = i.year AND s.country_iso = importer AND s.other = exporter
LEFT JOIN tariff_rates r
       ON r.year = i.year AND r.reporter_iso = importer AND r.commodity_code = i.commodity_code
