-- Tariff lines without outer white space, and with null for empty text and NA.
SELECT file_path, line_no, received_at,
       nullif(nullif(regexp_replace(COLUMNS(* EXCLUDE (file_path, line_no, received_at)),
                                    '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g'),
                     ''), 'NA')
FROM tariff_lines
