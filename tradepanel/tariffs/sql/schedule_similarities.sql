-- The exact similarity of every two schedules of a year that share an entry.
-- uses: tariff_panel
WITH entries AS (
    SELECT *, count(*) OVER (PARTITION BY year, reporter_iso) AS size
    FROM (SELECT DISTINCT year, reporter_iso, commodity_code, simple_average FROM tariff_panel)
    WHERE reporter_iso IS NOT NULL AND commodity_code IS NOT NULL AND simple_average IS NOT NULL
)
SELECT year, a.reporter_iso AS reporter_a, b.reporter_iso AS reporter_b,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM entries a JOIN entries b USING (year, commodity_code, simple_average)
WHERE a.reporter_iso < b.reporter_iso
GROUP BY year, a.reporter_iso, b.reporter_iso, a.size, b.size
