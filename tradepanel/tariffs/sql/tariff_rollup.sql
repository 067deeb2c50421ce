-- uses: tariff_rates
SELECT year, reporter_iso, level, product_group, count(*) AS n_products, avg(rate) AS mean_rate,
       min(rate) AS low_rate, max(rate) AS high_rate
FROM (
    SELECT *, 'heading' AS level, left(commodity_code, 4) AS product_group FROM tariff_rates
    UNION ALL SELECT *, 'chapter', left(commodity_code, 2) FROM tariff_rates
    UNION ALL SELECT *, 'total', 'TOTAL' FROM tariff_rates
)
GROUP BY ALL
