-- uses: restated_tariffs
SELECT DISTINCT * EXCLUDE (file_path, received_at, nomen_code, product_code) FROM restated_tariffs
