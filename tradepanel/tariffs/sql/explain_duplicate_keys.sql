-- uses: tariffs_with_current_reporter, hs_crosswalk, duplicate_panel_keys
WITH lines AS (
    SELECT DISTINCT year, reporter_iso, file_path, line_no,
           CASE t.nomen_code WHEN 'H4' THEN t.product_code ELSE hs12_product_code END AS commodity_code,
           (t.nomen_code, t.product_code) AS source,
           (sum_of_rates, min_rate, max_rate, simple_average, nbr_na_lines, nbr_free_lines,
            nbr_ave_lines, nbr_dutiable_lines, total_no_of_valid_lines, total_no_of_lines,
            rate_note) AS said
    FROM tariffs_with_current_reporter t
    LEFT JOIN hs_crosswalk x
           ON x.nomen_code = t.nomen_code AND x.product_code IS NOT DISTINCT FROM t.product_code
    WHERE t.nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5')
)
SELECT k.year, k.reporter_iso, k.commodity_code, k.n,
       count(DISTINCT (a.file_path, a.line_no)) AS n_lines, count(DISTINCT a.file_path) AS n_files,
       count(DISTINCT a.source) AS n_sources,
       bool_or(a.said IS DISTINCT FROM b.said AND a.source IS DISTINCT FROM b.source) AS from_merge,
       bool_or(a.said IS DISTINCT FROM b.said AND a.source IS NOT DISTINCT FROM b.source
               AND a.file_path <> b.file_path) AS from_redelivery,
       bool_or(a.said IS DISTINCT FROM b.said AND a.source IS NOT DISTINCT FROM b.source
               AND a.file_path = b.file_path) AS from_conflict
FROM duplicate_panel_keys k
JOIN lines a ON a.year = k.year AND a.reporter_iso IS NOT DISTINCT FROM k.reporter_iso
            AND a.commodity_code IS NOT DISTINCT FROM k.commodity_code
JOIN lines b ON b.year = k.year AND b.reporter_iso IS NOT DISTINCT FROM k.reporter_iso
            AND b.commodity_code IS NOT DISTINCT FROM k.commodity_code
GROUP BY ALL
