-- uses: tariff_panel
SELECT year, reporter_iso, commodity_code, count(*) AS n
FROM tariff_panel
WHERE year BETWEEN 2002 AND 2020
GROUP BY ALL
HAVING count(*) > 1
