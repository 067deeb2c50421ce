-- uses: csv_headers
WITH layouts AS (
    SELECT names, count(*) AS n_files,
           ['nomen_code', 'reporter_iso_n', 'year', 'product_code', 'sum_of_rates', 'min_rate',
            'max_rate', 'simple_average', 'nbr_na_lines', 'nbr_free_lines', 'nbr_ave_lines',
            'nbr_dutiable_lines', 'total_no_of_valid_lines', 'total_no_of_lines'] AS required
    FROM csv_headers
    GROUP BY names
)
SELECT array_to_string(names, ',') AS layout, n_files,
       coalesce((SELECT string_agg(name, ',' ORDER BY name) FROM unnest(required) AS t (name)
                 WHERE NOT list_contains(names, name)), '') AS missing_columns,
       coalesce((SELECT string_agg(DISTINCT name, ',' ORDER BY name) FROM unnest(names) AS t (name)
                 WHERE NOT list_contains(required, name)), '') AS extra_columns
FROM layouts
