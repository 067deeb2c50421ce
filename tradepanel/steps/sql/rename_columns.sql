-- uses: restated_tariffs
SELECT reporter_iso, year, COLUMNS('_rates?$|_average$|_lines$'), rate_note, commodity_code
FROM restated_tariffs
