-- uses: tariff_panel
SELECT row_number() OVER (
           ORDER BY year, reporter_iso, commodity_code, sum_of_rates, min_rate, max_rate,
                    simple_average, nbr_na_lines, nbr_free_lines, nbr_ave_lines, nbr_dutiable_lines,
                    total_no_of_valid_lines, total_no_of_lines, rate_note
       ) AS position, *
FROM tariff_panel
