-- uses: tariff_rates
SELECT reporter_iso, commodity_code, count(*)::INTEGER AS n_years,
       string_agg(year::VARCHAR, ',' ORDER BY year) AS years
FROM tariff_rates
GROUP BY ALL
