"""Near-duplicate detection using set similarity joins on shingles or signatures."""
