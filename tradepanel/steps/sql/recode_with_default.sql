-- uses: ascii_fold, default_aliases
SELECT country1, coalesce(country_iso, folded_name) AS recoded
FROM ascii_fold LEFT JOIN default_aliases USING (folded_name)
