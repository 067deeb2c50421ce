-- uses: bilateral_trade_panel, treaty_sides
WITH entries AS (
    SELECT country_iso AS importer, other AS exporter, min(s.year) AS entry_year
    FROM treaty_sides s JOIN treaty_sides p USING (country_iso, other)
    WHERE s.rta = 1 AND p.rta = 0 AND p.year = s.year - 1
    GROUP BY ALL
)
SELECT f.year - entry_year AS relative_year, count(*) AS n_flows,
       avg(ln(f.trade_value / b.trade_value)) AS mean_log_change
FROM entries
JOIN bilateral_trade_panel b USING (importer, exporter)
JOIN bilateral_trade_panel f USING (importer, exporter)
WHERE b.year = entry_year - 1 AND f.year - entry_year BETWEEN -5 AND 5
  AND b.trade_value > 0 AND f.trade_value > 0
GROUP BY ALL
