-- uses: restated_tariffs
SELECT DISTINCT * EXCLUDE (file_path, received_at, nomen_code, product_code), file_path
FROM restated_tariffs
WHERE reporter_iso IS NOT NULL
QUALIFY rank() OVER (PARTITION BY year, reporter_iso ORDER BY received_at DESC, file_path DESC) = 1
