-- The header of each tariff CSV file, in snake case.
-- uses: csv_records
SELECT file_path,
       list_transform(fields, lambda name: trim(regexp_replace(
           lower(regexp_replace(name, '([a-z])([A-Z])', '\1_\2', 'g')), '[^a-z0-9]+', '_', 'g'
       ), '_')) AS names
FROM csv_records
WHERE record_no = 1
