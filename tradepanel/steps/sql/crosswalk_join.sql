-- uses: clean_tariffs, hs_crosswalk
SELECT t.*, hs12_product_code
FROM clean_tariffs t
LEFT JOIN hs_crosswalk x
       ON x.nomen_code = t.nomen_code AND x.product_code IS NOT DISTINCT FROM t.product_code
