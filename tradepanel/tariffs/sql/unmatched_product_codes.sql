-- uses: clean_tariffs, hs_crosswalk
WITH used AS (
    SELECT nomen_code, product_code, count(*) AS n_rows, count(DISTINCT file_path) AS n_files,
           min(year) AS first_year, max(year) AS last_year
    FROM clean_tariffs
    WHERE nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H5')
    GROUP BY ALL
)
SELECT u.nomen_code, u.product_code,
       CASE WHEN count(x.nomen_code) = 0 THEN 'unlisted' ELSE 'no_target' END AS reason,
       n_rows, n_files, first_year, last_year
FROM used u
LEFT JOIN hs_crosswalk x
       ON x.nomen_code = u.nomen_code AND x.product_code IS NOT DISTINCT FROM u.product_code
GROUP BY ALL
HAVING count(hs12_product_code) = 0
