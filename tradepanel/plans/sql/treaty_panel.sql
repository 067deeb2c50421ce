-- uses: dated_treaty_panel
SELECT year, country1, country2, rta FROM dated_treaty_panel
