-- uses: treaty_sides
SELECT s.year, s.country_iso, count(*) AS n_pairs, count(*) FILTER (s.rta = 1) AS n_partners,
       count(*) FILTER (s.rta = 1 AND p.rta = 0) AS n_gained,
       count(*) FILTER (s.rta = 0 AND p.rta = 1) AS n_lost
FROM treaty_sides s
LEFT JOIN treaty_sides p
       ON p.country_iso = s.country_iso AND p.other = s.other AND p.year = s.year - 1
GROUP BY ALL
