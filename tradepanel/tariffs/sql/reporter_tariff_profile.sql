-- uses: tariff_rates
SELECT year, reporter_iso, count(*) AS n_products, avg(rate) AS mean_rate,
       median(rate) AS median_rate,
       count(*) FILTER (abs(rate) <= 1e-9) / count(*) AS duty_free_share,
       count(*) FILTER (rate > 15 + 1e-9) / count(*) AS peak_share
FROM tariff_rates
GROUP BY ALL
