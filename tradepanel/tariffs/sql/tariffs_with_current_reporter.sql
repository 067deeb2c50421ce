-- Cleaned lines with legacy reporter codes replaced.
-- uses: clean_tariffs
SELECT *,
       CASE reporter_iso3
           WHEN 'rom' THEN 'rou' WHEN 'tmp' THEN 'tls' WHEN 'ser' THEN 'srb'
           WHEN 'sud' THEN 'sdn' WHEN 'zar' THEN 'cod' ELSE reporter_iso3
       END AS reporter_iso
FROM clean_tariffs
