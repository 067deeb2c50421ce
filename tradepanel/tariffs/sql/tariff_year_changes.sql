-- uses: tariff_rates
SELECT r.year, r.reporter_iso, r.commodity_code, p.rate AS previous_rate, r.rate,
       CASE WHEN r.rate < p.rate THEN 'cut' ELSE 'rise' END AS direction
FROM tariff_rates r
JOIN tariff_rates p
  ON p.reporter_iso = r.reporter_iso AND p.commodity_code = r.commodity_code AND p.year = r.year - 1
WHERE abs(r.rate - p.rate) > 1e-9
