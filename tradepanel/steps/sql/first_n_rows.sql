-- uses: treaty_panel
SELECT row_number() OVER (ORDER BY year, country1, country2, rta) AS position, *
FROM treaty_panel
QUALIFY position <= 10
