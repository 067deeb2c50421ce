-- uses: delivered_rates
SELECT year, reporter_iso, nomen_code, product_code,
       first(simple_average ORDER BY received_at, file_path, line_no) AS first_rate,
       last(simple_average ORDER BY received_at, file_path, line_no) AS latest_rate,
       max(received_at) AS latest_received
FROM delivered_rates
GROUP BY year, reporter_iso, nomen_code, product_code
HAVING first_rate <> latest_rate
