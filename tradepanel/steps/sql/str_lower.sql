SELECT country1, lower(country1) AS lowered FROM treaty_dyads
