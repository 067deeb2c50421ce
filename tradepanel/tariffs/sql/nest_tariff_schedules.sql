-- uses: tariff_rates
SELECT year, reporter_iso, count(*) AS n_entries,
       string_agg(commodity_code, ',' ORDER BY commodity_code) AS commodity_codes,
       max(rate) AS top_rate
FROM tariff_rates
GROUP BY ALL
