"""Job that turns treaty records keyed by country name into a panel keyed by country code."""

from pyspark.sql import DataFrame

from tradepanel.countries.names import CountryLookup
from tradepanel.plans.outputs import TREATIES, Actions, Recipe, build
from tradepanel.schema import FIRST_YEAR
from tradepanel.sources.inputs import Inputs
from tradepanel.treaties.panel import treaty_panel


def run_treaty_job(
    inputs: Inputs,
    output_root: str,
    first_year: int = FIRST_YEAR,
    *,
    rebuild: bool = True
) -> Actions:
    """Publish the treaty panel to ``treaties/<year>/``. By default, a rerun overwrites it."""
    return build(
        inputs, output_root, [build_treaty_recipe(inputs, first_year)], rebuild=rebuild
    )


def build_treaty_recipe(inputs: Inputs, first_year: int) -> Recipe:
    """Return the recipe for building the treaty panel."""

    def build_panel() -> DataFrame:
        return treaty_panel(
            inputs.table("treaty_dyads"), CountryLookup.load(inputs), first_year
        )

    return Recipe(
        TREATIES,
        build_panel,
        ["treaty_dyads", "country_names"],
        {"first_year": first_year},
    )
