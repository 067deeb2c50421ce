-- uses: tariffs_with_current_reporter, lower_case_country_codes
SELECT reporter_iso, reporter_iso_n,
       (SELECT min(iso3_digit_alpha) FROM lower_case_country_codes
        WHERE country_code = reporter_iso_n) AS listed_iso,
       count(*) AS n_rows, count(DISTINCT file_path) AS n_files
FROM tariffs_with_current_reporter
WHERE reporter_iso_n IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM lower_case_country_codes
                  WHERE country_code = reporter_iso_n AND iso3_digit_alpha = reporter_iso)
GROUP BY reporter_iso, reporter_iso_n
