-- uses: parsed_tariffs
SELECT received_at::DATE AS received_date, count(*) AS n_rows,
       count(*) - count(year) AS n_bad_year,
       count(*) - count(*) FILTER (nomen_code IN ('H0', 'H1', 'H2', 'H3', 'H4', 'H5'))
           AS n_unknown_revision,
       count(*) - count(reporter_iso3) AS n_no_reporter,
       count(*) - count(simple_average) AS n_no_rate
FROM parsed_tariffs
GROUP BY ALL
