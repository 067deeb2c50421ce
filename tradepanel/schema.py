"""Column names and constants shared across jobs."""

# Both panels start in 2002. Analyses that combine them with trade data end in 2020.
FIRST_YEAR = 2002
STUDY_YEARS = (FIRST_YEAR, 2020)

# Maps each Harmonized System (HS) revision to its product code column in the concordance.
REVISION_COLUMNS = {
    "H0": "hs92",
    "H1": "hs96",
    "H2": "hs02",
    "H3": "hs07",
    "H4": "hs12",
    "H5": "hs17",
}
REVISIONS = tuple(REVISION_COLUMNS)
PANEL_REVISION = "H4"

# Measures of a tariff record: four rates in percent, then six counts of national tariff lines.
MEASURES = (
    "sum_of_rates",
    "min_rate",
    "max_rate",
    "simple_average",
    "nbr_na_lines",
    "nbr_free_lines",
    "nbr_ave_lines",
    "nbr_dutiable_lines",
    "total_no_of_valid_lines",
    "total_no_of_lines",
)
INTEGER_FIELDS = ("reporter_iso_n", "year")
REQUIRED_FIELDS = ("nomen_code", *INTEGER_FIELDS, "product_code", *MEASURES)
TARIFF_FIELDS = (*REQUIRED_FIELDS, "rate_note")

# Lineage columns that identify a tariff record's source. They are never cleaned or published.
PROVENANCE_COLUMNS = ("archive_path", "file_path", "line_no", "received_at")
# Columns that the jobs add to a tariff record.
DERIVED_COLUMNS = ("file_name", "reporter_iso3", "reporter_iso", "commodity_code")

# A schedule is one reporter's tariffs for one year.
SCHEDULE_KEY = ("year", "reporter_iso")

# Rates are floating-point averages, so values within this tolerance are treated as equal.
RATE_TOLERANCE = 1e-9
