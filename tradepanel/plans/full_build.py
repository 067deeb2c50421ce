"""Build both panels and the audit in one run, with a manifest of the published partitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradepanel.operators.reshape import union_by_name
from tradepanel.plans import outputs
from tradepanel.plans.outputs import Actions, Output, Recipe, build
from tradepanel.plans.tariff_job import TariffJob
from tradepanel.plans.treaty_job import build_treaty_recipe
from tradepanel.schema import FIRST_YEAR
from tradepanel.sources.inputs import Inputs
from tradepanel.storage.value_folders import NULL_FOLDER


def build_all(
    inputs: Inputs,
    output_root: str,
    first_year: int = FIRST_YEAR,
    *,
    source: str = "lines",
    extra_columns: Sequence[str] | None = None,
    types: Mapping[str, str] | None = None,
    rebuild: bool = False,
) -> Actions:
    """Publish ``treaties``, ``audits``, ``tariffs`` and ``manifest`` under ``output_root``.

    Rerunning after an interruption keeps the completed outputs and builds the rest. The manifest is
    always recomputed from the stored data. ``source``, ``extra_columns`` and ``types`` are passed
    to the tariff job.
    """
    tariff_job = TariffJob(
        inputs, source, first_year, extra_columns=extra_columns, types=types or {}
    )
    recipes = [build_treaty_recipe(inputs, first_year), *tariff_job.recipes()]
    actions = build(inputs, output_root, recipes, rebuild=rebuild)
    manifest_recipe = Recipe(
        outputs.MANIFEST, lambda: build_manifest(inputs.spark, output_root)
    )
    return actions | build(inputs, output_root, [manifest_recipe], rebuild=True)


def build_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Return the row count of each partition of the two panels and the audit."""
    published = (outputs.TREATIES, outputs.TARIFFS, outputs.AUDITS)
    return union_by_name(
        _count_partition_rows(spark, root, output) for output in published
    )


def _count_partition_rows(spark: SparkSession, root: str, output: Output) -> DataFrame:
    partition_keys = output.folders.by
    path_parts = [
        F.coalesce(F.col(key).cast("string"), F.lit(NULL_FOLDER))
        for key in partition_keys
    ]
    return output.sizes(spark, root).select(
        F.lit(output.name).alias("dataset"),
        F.concat_ws("/", *path_parts).alias("folder"),
        "n_rows",
    )
