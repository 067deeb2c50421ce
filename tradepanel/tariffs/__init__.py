"""Applied tariffs: parsing raw records, building the panel, and downstream analyses."""
