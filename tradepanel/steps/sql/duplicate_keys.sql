-- uses: treaty_panel
SELECT year, country1, country2, count(*) AS n FROM treaty_panel GROUP BY ALL HAVING count(*) > 1
