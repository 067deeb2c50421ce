-- uses: parsed_tariffs, hs_crosswalk
WITH lines AS (
    SELECT file_path, n_links,
           CASE WHEN year IS NULL THEN 'no_year'
                WHEN year < 2002 THEN 'early_year'
                WHEN coalesce(t.nomen_code, '') NOT IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5')
                    THEN 'unknown_revision'
                WHEN t.nomen_code = 'H4' THEN 'passed'
                WHEN n_links > 0 THEN 'mapped'
                ELSE 'unmatched'
           END AS outcome
    FROM parsed_tariffs t
    LEFT JOIN (SELECT nomen_code, product_code, count(*) AS n_links
               FROM hs_crosswalk GROUP BY ALL) x
           ON x.nomen_code = t.nomen_code AND x.product_code IS NOT DISTINCT FROM t.product_code
)
SELECT file_path, outcome, count(*) AS n_input_rows,
       sum(CASE outcome WHEN 'mapped' THEN n_links WHEN 'passed' THEN 1 WHEN 'unmatched' THEN 1
                        ELSE 0 END)::BIGINT AS n_expanded_rows
FROM lines
GROUP BY file_path, outcome
