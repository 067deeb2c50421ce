-- uses: tariff_panel
SELECT year, reporter_iso,
       (row_number() OVER (PARTITION BY year, reporter_iso
                           ORDER BY max(max_rate) DESC, commodity_code))::INTEGER AS position,
       commodity_code, max(max_rate) AS peak_rate
FROM tariff_panel
WHERE reporter_iso IS NOT NULL AND commodity_code IS NOT NULL AND max_rate IS NOT NULL
GROUP BY year, reporter_iso, commodity_code
QUALIFY position <= 10
