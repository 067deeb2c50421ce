-- uses: clean_tariffs
SELECT nomen_code, coalesce(nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5'), false) AS supported,
       count(*) AS n_rows, count(DISTINCT reporter_iso3) AS n_reporters,
       min(year) AS first_year, max(year) AS last_year
FROM clean_tariffs
GROUP BY nomen_code
