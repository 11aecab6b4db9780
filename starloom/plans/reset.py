"""Create and truncate warehouse tables."""

from starloom.baskets.store import deactivate_rules
from starloom.storage.schemas import RATE_TABLES, TABLES
from starloom.storage.warehouse import Warehouse


def create_tables(warehouse: Warehouse) -> None:
    """Create any missing tables with their declared schemas, preserving existing data."""
    with warehouse.transaction() as tx:
        tx.create(*TABLES)


def reset(warehouse: Warehouse) -> None:
    """Truncate all tables except the exchange rate tables, which are slow to backfill."""
    _truncate_tables(warehouse, [table for table in TABLES if table not in RATE_TABLES])


def full_reset(warehouse: Warehouse) -> None:
    """Truncate all tables."""
    _truncate_tables(warehouse, list(TABLES))


def reset_dependent_state(warehouse: Warehouse) -> None:
    """Clear state that becomes stale when the star schema is rebuilt.

    Targets and rules reference customer and product surrogate keys that are about to change, and
    the load ledger would prevent reloading dates whose facts have been removed.
    """
    with warehouse.transaction() as tx:
        tx.truncate("sales_targets")
        tx.truncate("load_ledger")
        deactivate_rules(tx)


def _truncate_tables(warehouse: Warehouse, tables: list[str]) -> None:
    """Truncate facts before dimensions in one commit, and reset stream and refresh progress."""
    with warehouse.transaction() as tx:
        tx.create(*tables)
        for table in tables:
            tx.truncate(table)
        tx.clear_marks()
