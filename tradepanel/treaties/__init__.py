"""Trade agreements: the treaty panel, country-pair histories and yearly treaty networks."""
