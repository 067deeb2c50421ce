-- uses: tariff_panel
SELECT year, reporter_iso, commodity_code, avg(simple_average) AS rate,
       min(simple_average) AS low_rate, max(simple_average) AS high_rate, count(*) AS n_panel_rows
FROM tariff_panel
WHERE reporter_iso IS NOT NULL AND commodity_code IS NOT NULL AND simple_average IS NOT NULL
GROUP BY ALL
