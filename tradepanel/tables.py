"""Base tables for most analyses, derived from the inputs with the default settings."""

from functools import cached_property

from pyspark.sql import DataFrame

from tradepanel.countries.names import CountryLookup
from tradepanel.sources.inputs import Inputs
from tradepanel.tariffs import cleaning
from tradepanel.tariffs import panel as tariffs
from tradepanel.trade import flows, policy
from tradepanel.treaties import panel as treaties
from tradepanel.treaties.pairs import treaty_pairs


class Tables(Inputs):
    """Exposes input and derived tables as properties, as in ``Tables(spark, root).rates``.

    Every table is lazily evaluated. Nothing is computed or stored until it is used, so predicate
    pushdown and column pruning still apply to downstream queries.
    """

    @cached_property
    def lines(self) -> DataFrame:
        return self.table("tariff_lines")

    @cached_property
    def concordance(self) -> DataFrame:
        return self.table("hs_concordance")

    @cached_property
    def dyads(self) -> DataFrame:
        return self.table("treaty_dyads")

    @cached_property
    def trade(self) -> DataFrame:
        return self.table("trade_flows")

    @cached_property
    def lookup(self) -> CountryLookup:
        return CountryLookup.load(self)

    @cached_property
    def parsed(self) -> DataFrame:
        """Parsed tariff lines for all years."""
        return cleaning.parse_tariffs(self.lines)

    @cached_property
    def cleaned(self) -> DataFrame:
        """Parsed tariff lines, filtered to the panel's years."""
        return cleaning.clean_tariffs(self.lines)

    @cached_property
    def restated(self) -> DataFrame:
        """Tariff panel rows with harmonized product codes, before deduplication."""
        return tariffs.harmonize_codes(self.cleaned, self.concordance)

    @cached_property
    def tariff_panel(self) -> DataFrame:
        return tariffs.tariff_panel(self.cleaned, self.concordance)

    @cached_property
    def rates(self) -> DataFrame:
        """One tariff rate per year, reporter and product."""
        return tariffs.tariff_rates(self.tariff_panel)

    @cached_property
    def treaty_panel(self) -> DataFrame:
        return treaties.treaty_panel(self.dyads, self.lookup)

    @cached_property
    def dated_treaty_panel(self) -> DataFrame:
        return treaties.build_timestamped_panel(self.dyads, self.lookup)

    @cached_property
    def pairs(self) -> DataFrame:
        """One treaty status per year and unordered country pair."""
        return treaty_pairs(self.dated_treaty_panel)

    @cached_property
    def imports(self) -> DataFrame:
        """Imports per pair and HS 2012 product."""
        return flows.build_product_imports(self.trade, self.concordance)

    @cached_property
    def totals(self) -> DataFrame:
        """Total bilateral trade per year and direction."""
        return flows.build_bilateral_totals(self.trade)

    @cached_property
    def gravity(self) -> DataFrame:
        """Product-level imports joined with treaty status and tariff rates."""
        return policy.gravity_table(self.imports, self.pairs, self.rates)

    @cached_property
    def bilateral(self) -> DataFrame:
        """Total bilateral trade joined with treaty status."""
        return policy.build_bilateral_panel(self.totals, self.pairs)
