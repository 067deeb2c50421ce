-- uses: trimmed_tariff_lines, parsed_tariffs
WITH texts AS (
    UNPIVOT (SELECT count(COLUMNS('_iso_n$|^year$|_rates?$|_average$|_lines$'))
             FROM trimmed_tariff_lines)
    ON COLUMNS(*) INTO NAME column_name VALUE n_present
), numbers AS (
    UNPIVOT (SELECT COLUMNS('_iso_n$|^year$|_rates?$|_average$|_lines$')::DOUBLE
             FROM parsed_tariffs)
    ON COLUMNS(*) INTO NAME column_name VALUE number
)
SELECT column_name, (SELECT count(*) FROM tariff_lines) - n_present AS n_missing,
       n_present - count(number) AS n_invalid, count(number) AS n_valid,
       min(number) AS min_value, max(number) AS max_value
FROM texts LEFT JOIN numbers USING (column_name)
GROUP BY column_name, n_present
