-- uses: dated_treaty_panel
SELECT country1, country2, max(year) AS latest_year,
       first(rta ORDER BY year DESC, recorded_at DESC, rta DESC) AS rta, count(*) AS n_records
FROM dated_treaty_panel
GROUP BY country1, country2
