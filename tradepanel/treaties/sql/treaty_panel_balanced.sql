-- uses: treaty_sides
WITH grid AS (
    SELECT *, unnest(range(2002, 2021))::INTEGER AS year
    FROM (SELECT DISTINCT country_iso, other FROM treaty_sides)
)
SELECT g.year, g.country_iso AS country1, g.other AS country2, coalesce(s.rta, 0) AS rta,
       coalesce(s.year = g.year, false) AS observed
FROM grid g
ASOF LEFT JOIN treaty_sides s
  ON s.country_iso = g.country_iso AND s.other = g.other AND g.year >= s.year
