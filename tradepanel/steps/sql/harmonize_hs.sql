-- uses: crosswalk_join
SELECT DISTINCT reporter_iso3, year, COLUMNS('_rates?$|_average$|_lines$'), rate_note,
       CASE WHEN nomen_code = 'H4' THEN product_code ELSE hs12_product_code END AS commodity_code
FROM crosswalk_join
WHERE nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5')
