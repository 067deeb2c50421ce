-- Every non-blank record of the tariff CSV files as a list of values; record 1 is the header.
WITH files AS (
    SELECT file_path,
           list_filter(regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''),
                                          '(?:"[^"]*"|[^"\n])+'),
                       lambda record: regexp_matches(record, '[^ \t\r]')) AS records
    FROM tariff_files
    WHERE ends_with(file_path, 'CSV')
)
SELECT file_path, record_no,
       list_transform(regexp_extract_all(',' || record, ',("(?:[^"]|"")*"|[^,]*)', 1),
                      lambda field: CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                                         ELSE field END) AS fields
FROM (SELECT file_path, generate_subscripts(records, 1) AS record_no, unnest(records) AS record
      FROM files)
