SELECT * FROM treaty_dyads WHERE year >= 2002
