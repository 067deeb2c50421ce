-- uses: folded_country_names
SELECT country1, folded_name FROM treaty_dyads LEFT JOIN folded_country_names ON name = country1
