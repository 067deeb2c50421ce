-- uses: imports_hs12, treaty_pairs
WITH now AS (
    SELECT * FROM imports_hs12 WHERE commodity_code IS NOT NULL AND import_value > 0
), past AS (
    SELECT year + 1 AS year, importer, exporter, commodity_code, import_value AS old FROM now
), margins AS (
    SELECT year, importer, exporter,
           count(*) - count(old) AS n_new, count(*) - count(import_value) AS n_dropped,
           count(old + import_value) AS n_kept,
           coalesce(sum(import_value) FILTER (old IS NULL), 0) AS new_value,
           coalesce(sum(old) FILTER (import_value IS NULL), 0) AS dropped_value,
           coalesce(sum(old) FILTER (import_value > 0), 0) AS kept_before,
           coalesce(sum(import_value) FILTER (old > 0), 0) AS kept_after
    FROM now FULL JOIN past USING (year, importer, exporter, commodity_code)
    GROUP BY year, importer, exporter
    HAVING count(old) > 0 AND count(import_value) > 0
)
SELECT m.year, importer, exporter, coalesce(a.rta, 0) AS rta, coalesce(b.rta, 0) AS previous_rta,
       m.* EXCLUDE (year, importer, exporter)
FROM margins m
LEFT JOIN treaty_pairs a ON a.year = m.year AND a.country_a = least(importer, exporter)
                        AND a.country_b = greatest(importer, exporter)
LEFT JOIN treaty_pairs b ON b.year = m.year - 1 AND b.country_a = least(importer, exporter)
                        AND b.country_b = greatest(importer, exporter)
