SELECT year, country1, country2, at_least_one_valid_treaty AS rta FROM treaty_dyads
