-- uses: csv_records, csv_headers
WITH aligned AS (
    SELECT file_path,
           fields[list_position(names, 'nomen_code')] AS nomen_code,
           fields[list_position(names, 'reporter_iso_n')] AS reporter_iso_n,
           fields[list_position(names, 'year')] AS year,
           fields[list_position(names, 'product_code')] AS product_code,
           fields[list_position(names, 'sum_of_rates')] AS sum_of_rates,
           fields[list_position(names, 'min_rate')] AS min_rate,
           fields[list_position(names, 'max_rate')] AS max_rate,
           fields[list_position(names, 'simple_average')] AS simple_average,
           fields[list_position(names, 'nbr_na_lines')] AS nbr_na_lines,
           fields[list_position(names, 'nbr_free_lines')] AS nbr_free_lines,
           fields[list_position(names, 'nbr_ave_lines')] AS nbr_ave_lines,
           fields[list_position(names, 'nbr_dutiable_lines')] AS nbr_dutiable_lines,
           fields[list_position(names, 'total_no_of_valid_lines')] AS total_no_of_valid_lines,
           fields[list_position(names, 'total_no_of_lines')] AS total_no_of_lines,
           fields[list_position(names, 'rate_note')] AS rate_note
    FROM csv_records JOIN csv_headers USING (file_path)
    WHERE record_no > 1
)
SELECT file_path,
       nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (file_path)),
                                    '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
                     ''), 'NA')
FROM aligned
