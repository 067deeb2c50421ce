-- uses: treaty_sides
WITH RECURSIVE reached (year, country_iso, origin) AS (
    SELECT year, country_iso, country_iso FROM treaty_sides
    UNION
    SELECT year, other, origin
    FROM reached JOIN treaty_sides USING (year, country_iso)
    WHERE rta = 1 AND origin < other
)
SELECT year, country_iso, min(origin) AS bloc_id,
       count(*) OVER (PARTITION BY year, min(origin)) AS bloc_size
FROM reached
GROUP BY year, country_iso
