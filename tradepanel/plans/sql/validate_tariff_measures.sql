-- uses: clean_tariffs
WITH checked AS (
    SELECT file_path, line_no,
           unnest([
               CASE WHEN least(*COLUMNS('_rates?$|_average$|_lines$')) < 0
                    THEN 'negative_measure' END,
               CASE WHEN min_rate > simple_average OR min_rate > max_rate
                         OR simple_average > max_rate
                    THEN 'rate_order' END,
               CASE WHEN total_no_of_valid_lines > 0
                         AND abs(simple_average - sum_of_rates / total_no_of_valid_lines) > 0.010001
                    THEN 'average_mismatch' END,
               CASE WHEN nbr_free_lines + nbr_dutiable_lines <> total_no_of_valid_lines
                    THEN 'valid_lines' END,
               CASE WHEN total_no_of_valid_lines + nbr_na_lines <> total_no_of_lines
                    THEN 'total_lines' END
           ]) AS rule,
           year, reporter_iso3, product_code
    FROM clean_tariffs
)
SELECT DISTINCT * FROM checked WHERE rule IS NOT NULL
