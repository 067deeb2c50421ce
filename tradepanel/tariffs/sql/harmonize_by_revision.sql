-- uses: restated_tariffs
SELECT DISTINCT * EXCLUDE (file_path, received_at) FROM restated_tariffs
