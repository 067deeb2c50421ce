"""Product code mappings across revisions of the Harmonized System."""
