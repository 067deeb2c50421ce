-- uses: tariff_panel
SELECT year, reporter_iso, count(*) AS n_rows, count(DISTINCT commodity_code) AS n_commodities
FROM tariff_panel
WHERE year BETWEEN 2002 AND 2020
GROUP BY ALL
