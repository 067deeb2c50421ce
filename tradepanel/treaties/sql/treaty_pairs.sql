-- uses: dated_treaty_panel
SELECT year, least(country1, country2) AS country_a, greatest(country1, country2) AS country_b,
       bool_or(rta = 1)::INTEGER AS rta, count(*)::INTEGER AS n_directions,
       count(DISTINCT rta) > 1 AS directions_disagree
FROM (SELECT * FROM dated_treaty_panel
      WHERE country1 <> country2
      QUALIFY row_number() OVER (PARTITION BY year, country1, country2
                                 ORDER BY recorded_at DESC, rta DESC) = 1)
GROUP BY 1, 2, 3
