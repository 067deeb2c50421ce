-- uses: hs_crosswalk
SELECT *,
       CASE WHEN n_targets = 1 AND n_sources = 1 THEN 'one_to_one'
            WHEN n_sources = 1 THEN 'split'
            WHEN n_targets = 1 THEN 'merge'
            ELSE 'many_to_many'
       END AS relation
FROM (SELECT *, count(*) OVER (PARTITION BY nomen_code, product_code) AS n_targets,
             count(*) OVER (PARTITION BY nomen_code, hs12_product_code) AS n_sources
      FROM hs_crosswalk
      WHERE product_code IS NOT NULL AND hs12_product_code IS NOT NULL)
