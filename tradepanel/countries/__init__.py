"""Country name resolution and audits of names and codes missing from the lookup tables."""
