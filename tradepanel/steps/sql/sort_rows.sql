-- uses: select_alias
SELECT row_number() OVER (ORDER BY year, country1, country2, rta) AS position, * FROM select_alias
