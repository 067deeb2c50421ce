SELECT nomen_code,
       CASE nomen_code WHEN 'H0' THEN 'hs92' WHEN 'H1' THEN 'hs96' WHEN 'H2' THEN 'hs02'
                       WHEN 'H3' THEN 'hs07' WHEN 'H4' THEN 'hs12' WHEN 'H5' THEN 'hs17'
       END AS concordance_column
FROM tariff_lines
