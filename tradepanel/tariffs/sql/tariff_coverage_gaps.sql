-- uses: tariff_panel, reporter_universe
WITH expected AS (
    SELECT reporter_iso, unnest(range(2002, 2021))::INTEGER AS year
    FROM (SELECT DISTINCT reporter_iso FROM reporter_universe WHERE reporter_iso IS NOT NULL)
)
SELECT reporter_iso, e.year,
       max(p.year) FILTER (p.year < e.year) AS previous_year,
       min(p.year) FILTER (p.year > e.year) AS next_year
FROM expected e
LEFT JOIN (SELECT DISTINCT reporter_iso, year FROM tariff_panel) p USING (reporter_iso)
GROUP BY reporter_iso, e.year
HAVING count(*) FILTER (p.year = e.year) = 0
