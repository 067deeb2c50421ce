-- uses: delivered_rates
WITH observations AS (
    SELECT * FROM delivered_rates
    QUALIFY row_number() OVER (
        PARTITION BY year, reporter_iso, nomen_code, product_code, received_at
        ORDER BY file_path DESC, line_no DESC
    ) = 1
), starts AS (
    SELECT * FROM observations
    QUALIFY simple_average IS DISTINCT FROM lag(simple_average)
        OVER (PARTITION BY year, reporter_iso, nomen_code, product_code ORDER BY received_at)
)
SELECT year, reporter_iso, nomen_code, product_code, received_at AS valid_from,
       lead(received_at) OVER (PARTITION BY year, reporter_iso, nomen_code, product_code
                               ORDER BY received_at) AS valid_to,
       simple_average
FROM starts
