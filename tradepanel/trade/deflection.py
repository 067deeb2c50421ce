"""Trade deflection: avoiding a tariff by routing goods through a lower-tariff treaty partner."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepanel.graphs.edges import symmetrize_edges
from tradepanel.operators.joins import prevent_broadcast
from tradepanel.schema import RATE_TOLERANCE
from tradepanel.session import register_pickle_by_value, get_task_count
from tradepanel.storage.scratch import materialize
from tradepanel.tariffs.panel import PANEL_KEY
from tradepanel.treaties.network import build_treaty_edges

register_pickle_by_value(__name__)

_IMPORTER_PRODUCT_KEY = ["year", "importer", "commodity_code"]


def find_deflection_routes(
    rates: DataFrame, pairs: DataFrame, imports: DataFrame
) -> DataFrame:
    """Return each tariff rate undercut by a direct treaty partner, with the cheapest route.

    ``via_iso`` is the smallest country code among the partners with the ``lowest_rate``.
    ``exposed_imports`` is the value of the product imported from all ``n_cheaper`` partners.
    """
    rates = materialize(rates.select(*PANEL_KEY, "rate"), "rates")
    importer_rates = rates.toDF(*_IMPORTER_PRODUCT_KEY, "rate")
    partner_rates = prevent_broadcast(
        rates.toDF("year", "exporter", "commodity_code", "their_rate")
    )
    edges = symmetrize_edges(build_treaty_edges(pairs), ["year"]).toDF(
        "year", "importer", "exporter"
    )
    edges = materialize(edges, "links")

    routes = find_undercut_rates(importer_rates, edges)
    is_cheaper = F.col("rate") - F.col("their_rate") > RATE_TOLERANCE
    exposed_imports = (
        imports.join(edges, edges.columns, "left_semi")
        .join(partner_rates, ["year", "exporter", "commodity_code"])
        .join(prevent_broadcast(importer_rates), _IMPORTER_PRODUCT_KEY)
        .where(is_cheaper)
        .groupBy(*_IMPORTER_PRODUCT_KEY)
        .agg(F.sum("import_value").alias("exposed_imports"))
    )
    return routes.join(exposed_imports, _IMPORTER_PRODUCT_KEY, "left").fillna(
        0.0, "exposed_imports"
    )


def find_undercut_rates(
    rates: DataFrame,
    edges: DataFrame,
    edges_per_task: int = 100_000,
    rates_per_task: int = 250_000,
) -> DataFrame:
    """Return the rates undercut by a partner, with ``n_cheaper``, ``lowest_rate`` and ``via_iso``.

    ``rates`` has one ``rate`` per year, importer and product. ``edges`` has the distinct partners
    (``exporter``) of each importer and year. Both inputs should be materialized.

    A direct join would shuffle one row per edge and product. Instead, each year is hash-partitioned
    by importer (``cell``) and product (``slice``), with bucket counts derived from the data. Each
    task handles one cell and one slice and receives a country's rates only once, regardless of how
    many of the cell's edges reference that country.
    """
    rates = rates.select(*_IMPORTER_PRODUCT_KEY, "rate").dropna()
    rate_counts = materialize(rates.groupBy("year", "importer").count(), "schedules")
    for side in ("importer", "exporter"):
        edges = edges.join(
            rate_counts.toDF("year", side, "count"), ["year", side], "left_semi"
        )
    cell_counts = edges.groupBy("year").agg(
        F.ceil(F.count("*") / edges_per_task).alias("cells")
    )
    slice_counts = rate_counts.groupBy("year").agg(
        F.ceil(F.sum("count") / rates_per_task).alias("slices")
    )
    cell_id = F.pmod(F.xxhash64("importer"), F.col("cells"))
    bucketed_edges = edges.join(
        cell_counts.join(slice_counts, "year"), "year"
    ).withColumn("cell", cell_id)
    bucketed_edges = materialize(bucketed_edges, "placed")
    endpoint = F.explode(F.array("importer", "exporter")).alias("importer")
    cell_countries = materialize(
        bucketed_edges.select("year", "cell", "slices", endpoint).distinct(), "cells"
    )

    task_key = ["year", "cell", "slice"]
    slice_ids = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    task_edges = bucketed_edges.withColumn("slice", slice_ids).select(
        *task_key, "importer", "exporter"
    )
    task_rates = (
        rates.join(cell_countries, ["year", "importer"])
        .withColumn("slice", F.pmod(F.xxhash64("commodity_code"), F.col("slices")))
        .drop("slices")
    )
    undercut_schema = StructType.fromDDL(
        "n_cheaper long, lowest_rate double, via_iso string"
    )
    return (
        task_rates.unionByName(task_edges, allowMissingColumns=True)
        # An explicit partition count prevents AQE from coalescing the partitions.
        .repartition(get_task_count(rates.sparkSession), *task_key)
        .groupBy(*task_key)
        .applyInArrow(
            _find_undercuts_in_group, StructType([*rates.schema, *undercut_schema])
        )
    )


def _find_undercuts_in_group(rows: pa.Table) -> pa.Table:
    """Find undercut rates in one group. Rows with an ``exporter`` are edges; the rest are rates."""
    rates = rows.filter(rows["exporter"].is_null())
    edges = rows.filter(rows["exporter"].is_valid())
    # Countries are indexed in sorted order, so the smallest index maps to the smallest code.
    countries = rates["importer"].unique().sort()
    products = rates["commodity_code"].unique()
    country_ids = pc.index_in(rates["importer"], countries).to_numpy().astype(np.int64)
    product_ids = pc.index_in(rates["commodity_code"], products).to_numpy()
    rate_values = rates["rate"].to_numpy()
    endpoints = {
        side: pc.index_in(edges[side], countries) for side in ("importer", "exporter")
    }
    importers, exporters = (
        side.to_numpy() for side in pa.table(endpoints).drop_null().columns
    )
    rate_index = _group_indices(country_ids, len(countries))
    edge_index = _group_indices(importers, len(countries))

    n_cheaper = np.zeros(len(rate_values), dtype=np.int64)
    lowest_rates = np.full(len(rate_values), np.inf)
    via_ids = np.full(len(rate_values), len(countries))
    row_by_product = np.full(len(products), -1)
    for importer in np.unique(importers):
        importer_rows = rate_index[importer]
        partner_rows = np.concatenate(
            [rate_index[partner] for partner in exporters[edge_index[importer]]]
        )
        row_by_product[product_ids[importer_rows]] = importer_rows
        matched_rows = row_by_product[product_ids[partner_rows]]
        row_by_product[product_ids[importer_rows]] = -1
        is_cheaper = (matched_rows >= 0) & (
            rate_values[matched_rows] - rate_values[partner_rows] > RATE_TOLERANCE
        )
        matched_rows = matched_rows[is_cheaper]
        partner_rows = partner_rows[is_cheaper]
        np.add.at(n_cheaper, matched_rows, 1)
        np.minimum.at(lowest_rates, matched_rows, rate_values[partner_rows])
        is_lowest = ~(
            rate_values[partner_rows] - lowest_rates[matched_rows] > RATE_TOLERANCE
        )
        np.minimum.at(
            via_ids, matched_rows[is_lowest], country_ids[partner_rows[is_lowest]]
        )
    indices = np.flatnonzero(n_cheaper)
    columns = {
        name: rates[name].take(indices) for name in (*_IMPORTER_PRODUCT_KEY, "rate")
    }
    columns.update(
        n_cheaper=n_cheaper[indices],
        lowest_rate=lowest_rates[indices],
        via_iso=countries.take(via_ids[indices]),
    )
    return pa.table(columns)


def _group_indices(group_ids: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Return the indices at which each ID in ``range(n_groups)`` occurs in ``group_ids``."""
    return np.split(
        np.argsort(group_ids),
        np.cumsum(np.bincount(group_ids, minlength=n_groups))[:-1],
    )
