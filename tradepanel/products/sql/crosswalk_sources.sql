-- uses: hs_crosswalk
SELECT nomen_code, hs12_product_code, count(*) AS n_sources,
       string_agg(product_code, ',' ORDER BY product_code) AS source_codes
FROM hs_crosswalk
WHERE product_code IS NOT NULL AND hs12_product_code IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
