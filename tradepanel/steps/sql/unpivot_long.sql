-- uses: select_alias
SELECT year, rta, 'country1' AS side, country1 AS country_name FROM select_alias
UNION ALL
SELECT year, rta, 'country2', country2 FROM select_alias
