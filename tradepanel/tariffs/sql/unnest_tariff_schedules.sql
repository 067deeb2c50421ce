-- uses: tariff_rates
SELECT year, reporter_iso,
       (row_number() OVER (PARTITION BY year, reporter_iso ORDER BY commodity_code))::INTEGER
           AS position,
       commodity_code, rate
FROM tariff_rates
