"""Stage data from the five stores in the common schema used to build the star schema."""

import logging
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.vocabulary import (
    DOCUMENTS,
    GRAPH,
    RELATIONAL_STORES,
    REST,
    STORES,
)
from starloom.operators.frames import union_all
from starloom.session import materialize, run_concurrently
from starloom.sources import documents, graph, relational
from starloom.sources.graph import Graph
from starloom.sources.landing import Landing
from starloom.storage.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


class Staging:
    """Read access to a warehouse's staging tables, as written by the latest extracts."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse

    @cached_property
    def customers(self) -> DataFrame:
        """Customer accounts from the four non-graph stores."""
        return self._warehouse.read("staging_customers")

    @cached_property
    def products(self) -> DataFrame:
        """Product catalogs from the four non-graph stores."""
        return self._warehouse.read("staging_products")

    @cached_property
    def orders(self) -> DataFrame:
        """Order headers from the stores that provide order totals: REST and documents."""
        return self._warehouse.read("staging_orders")

    @cached_property
    def sales(self) -> DataFrame:
        """Sales lines from all five stores; `line_key` identifies a line within its store."""
        return self._warehouse.read("staging_sales")

    @cached_property
    def graph(self) -> Graph:
        """Nodes and edges from the graph store."""
        return Graph(
            self._warehouse.read("staging_nodes"), self._warehouse.read("staging_edges")
        )

    @cached_property
    def accounts(self) -> DataFrame:
        """Customers from all five stores; graph customers lack `customer_id` and `created_on`."""
        graph_customers = self.graph.labelled(
            graph.CUSTOMER,
            "source_key",
            name="nombre",
            email="email",
            gender="genero",
            country="pais",
        ).withColumn("source_system", F.lit(GRAPH))
        other_customers = self.customers.select(
            "customer_id", "created_on", *graph_customers.columns
        )
        return union_all([other_customers, graph_customers])


class LandedStaging(Staging):
    """Staging data computed directly from the landing folder, for jobs that do not persist it."""

    def __init__(self, landing: Landing):
        self._landing = landing

    @cached_property
    def customers(self) -> DataFrame:
        return self._landing.customers()

    @cached_property
    def products(self) -> DataFrame:
        return self._landing.products()

    @cached_property
    def orders(self) -> DataFrame:
        landing = self._landing
        return union_all(
            [relational.build_rest_orders(landing), documents.order_headers(landing)]
        )

    @cached_property
    def sales(self) -> DataFrame:
        details = relational.flatten_details(self._landing, RELATIONAL_STORES)
        return union_all(
            [
                relational.build_sales_lines(details),
                documents.sales_lines(self._landing),
                graph.order_items(self.graph),
            ]
        )

    @cached_property
    def graph(self) -> Graph:
        return Graph.from_landing(self._landing)

    def with_sales_materialized(self) -> "LandedStaging":
        """Return a copy with materialized sales lines, for jobs that read them repeatedly."""
        staging = LandedStaging(self._landing)
        staging.sales = materialize(self.sales)
        return staging


def extract_stores(warehouse: Warehouse, landing: Landing, *stores: str) -> None:
    """Overwrite the given stores' partitions of the staging tables with their landed data.

    Other stores' partitions are untouched, so extracts can run concurrently. Relational stores
    that are extracted together share a single scan of the details, orders and catalogs.
    """
    if unknown := set(stores) - set(STORES):
        raise ValueError(
            f"unknown stores {sorted(unknown)}; choose from {', '.join(STORES)}"
        )
    details = None
    if relational_stores := [store for store in stores if store in RELATIONAL_STORES]:
        details = materialize(
            relational.flatten_details(landing, relational_stores, keep_text=True)
        )
    with warehouse.transaction() as tx:
        run_concurrently(
            tx.spark,
            *(partial(_stage_store, tx, landing, store, details) for store in stores),
        )


def has_data(landing: Landing, store: str) -> bool:
    """Return whether the landing folder contains any rows for the store."""
    if store == GRAPH:
        return landing.has_rows("graph_nodes") or landing.has_rows("graph_edges")
    if store == DOCUMENTS and landing.has_rows("doc_orders"):
        return True
    shared_tables = (
        "store_customers",
        "store_products",
        "store_orders",
        "store_order_details",
    )
    return not all(
        _filter_by_store(landing.table(name), store).isEmpty() for name in shared_tables
    )


def _stage_store(
    tx: Transaction, landing: Landing, store: str, details: DataFrame | None
) -> None:
    tables = _build_staging_tables(landing, store, details)
    timestamped = {
        name: df.withColumn("staged_at", tx.stamp) for name, df in tables.items()
    }
    tx.replace(store, **timestamped)
    log.info("staged %s into %s", store, ", ".join(tables))


def _build_staging_tables(
    landing: Landing, store: str, details: DataFrame | None
) -> dict[str, DataFrame]:
    if store == GRAPH:
        source_graph = Graph.from_landing(landing)
        return {
            "staging_nodes": source_graph.nodes,
            "staging_edges": source_graph.typed().distinct(),
            "staging_sales": graph.sales_lines(source_graph),
        }
    tables = {
        "staging_customers": _filter_by_store(landing.customers(), store),
        "staging_products": _filter_by_store(landing.products(), store),
    }
    if store == DOCUMENTS:
        tables["staging_orders"] = documents.order_headers(landing)
        tables["staging_sales"] = documents.sales_lines(landing, keep_notes=True)
        return tables
    details = _filter_by_store(details, store)
    tables["staging_sales"] = relational.build_sales_lines(details)
    tables["staging_quarantine"] = relational.get_quarantined_details(details)
    if store == REST:
        tables["staging_orders"] = relational.build_rest_orders(landing)
    return tables


def _filter_by_store(df: DataFrame, store: str) -> DataFrame:
    return df.filter(F.col("source_system") == store)
