-- uses: tariffs_with_current_reporter
WITH products AS (
    SELECT year, reporter_iso, nomen_code, product_code, simple_average,
           dense_rank() OVER (PARTITION BY year, reporter_iso
                              ORDER BY received_at DESC, file_path DESC) AS age
    FROM tariffs_with_current_reporter
    WHERE reporter_iso IS NOT NULL AND nomen_code IS NOT NULL AND product_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY year, reporter_iso, received_at, file_path, nomen_code,
                                            product_code ORDER BY line_no DESC) = 1
), compared AS (
    SELECT year, reporter_iso, nomen_code, product_code,
           CASE WHEN o.age IS NULL THEN 'added'
                WHEN n.age IS NULL THEN 'removed'
                WHEN o.simple_average IS DISTINCT FROM n.simple_average THEN 'changed'
           END AS change_type,
           o.simple_average AS old_rate, n.simple_average AS new_rate
    FROM (SELECT * FROM products WHERE age = 1) n
    FULL JOIN (SELECT * FROM products WHERE age = 2) o
         USING (year, reporter_iso, nomen_code, product_code)
)
SELECT * FROM compared
SEMI JOIN (SELECT * FROM products WHERE age = 2) USING (year, reporter_iso)
WHERE change_type IS NOT NULL
