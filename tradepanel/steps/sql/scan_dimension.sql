SELECT year, country1, country2, at_least_one_valid_treaty, recorded_at FROM treaty_dyads
