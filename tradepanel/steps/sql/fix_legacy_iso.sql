-- uses: tariffs_with_current_reporter
SELECT reporter_iso3, reporter_iso FROM tariffs_with_current_reporter
