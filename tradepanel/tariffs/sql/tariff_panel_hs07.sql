-- uses: tariffs_with_current_reporter
WITH links (revision, code, hs07) AS (
    SELECT 'H0', hs92, hs07 FROM hs_concordance UNION
    SELECT 'H1', hs96, hs07 FROM hs_concordance UNION
    SELECT 'H2', hs02, hs07 FROM hs_concordance UNION
    SELECT 'H4', hs12, hs07 FROM hs_concordance UNION
    SELECT 'H5', hs17, hs07 FROM hs_concordance
)
SELECT DISTINCT year, reporter_iso,
       CASE WHEN nomen_code = 'H3' THEN product_code ELSE hs07 END AS commodity_code,
       COLUMNS('_rates?$|_average$|_lines$'), rate_note
FROM tariffs_with_current_reporter
LEFT JOIN links ON revision = nomen_code AND code IS NOT DISTINCT FROM product_code
WHERE nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5')
