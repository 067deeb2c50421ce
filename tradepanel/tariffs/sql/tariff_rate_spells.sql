-- uses: tariff_rates
WITH starts AS (
    SELECT * FROM tariff_rates r
    WHERE NOT EXISTS (SELECT 1 FROM tariff_rates p
                      WHERE p.reporter_iso = r.reporter_iso AND p.commodity_code = r.commodity_code
                        AND p.year = r.year - 1 AND abs(p.rate - r.rate) <= 1e-9)
)
SELECT s.reporter_iso, s.commodity_code, s.year AS first_year, max(r.year) AS last_year, s.rate
FROM tariff_rates r
ASOF JOIN starts s
  ON s.reporter_iso = r.reporter_iso AND s.commodity_code = r.commodity_code AND r.year >= s.year
GROUP BY ALL
