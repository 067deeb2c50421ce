-- uses: dated_treaty_panel
SELECT * FROM dated_treaty_panel
QUALIFY row_number() OVER (PARTITION BY year, country1, country2
                           ORDER BY recorded_at DESC, rta DESC) = 1
