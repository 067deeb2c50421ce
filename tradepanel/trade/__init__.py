"""Trade flows joined to the tariff and treaty panels for trade policy analysis."""
