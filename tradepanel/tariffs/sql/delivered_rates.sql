-- The lines that give a rate to an identifiable reporter and product.
-- uses: tariffs_with_current_reporter
SELECT * FROM tariffs_with_current_reporter
WHERE reporter_iso IS NOT NULL AND nomen_code IS NOT NULL AND product_code IS NOT NULL
  AND simple_average IS NOT NULL
