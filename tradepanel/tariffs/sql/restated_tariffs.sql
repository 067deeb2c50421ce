-- Cleaned lines in HS 2012 codes, with their origin and before repeats are removed.
-- uses: tariffs_with_current_reporter, hs_crosswalk
SELECT file_path, received_at, nomen_code, product_code, year, reporter_iso, commodity_code,
       COLUMNS('_rates?$|_average$|_lines$'), rate_note
FROM (
    SELECT *, product_code AS commodity_code
    FROM tariffs_with_current_reporter
    WHERE nomen_code = 'H4'
    UNION ALL
    SELECT t.*, x.hs12_product_code
    FROM tariffs_with_current_reporter t
    LEFT JOIN hs_crosswalk x
           ON x.nomen_code = t.nomen_code AND x.product_code IS NOT DISTINCT FROM t.product_code
    WHERE t.nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H5')
)
