"""Resumable end-to-end refresh: extracts, star schema, association rules and sales targets."""

import logging
import time
import uuid
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.baskets.itemsets import basket_lines
from starloom.baskets.store import active_rules, refresh_rules
from starloom.currency.rates import upsert_manual_rates
from starloom.functions.money import MONEY_TYPE, total
from starloom.functions.vocabulary import DOCUMENTS, GRAPH, MSSQL, MYSQL, REST
from starloom.operators.frames import union_all
from starloom.plans.rebuild import rebuild_star
from starloom.session import run_concurrently, scratch_scope
from starloom.sources.landing import Landing
from starloom.sources.staging import extract_stores, has_data
from starloom.star.calendar import Period
from starloom.star.products import get_product_names
from starloom.storage.warehouse import Warehouse
from starloom.targets.planning import set_fixed_targets, read_warehouse_sales

log = logging.getLogger(__name__)

DONE = "done"
SKIPPED = "skipped"
FAILED = "failed"

RUN_MARK = "refresh_run"

EXTRACTS = {
    "extract-mssql": MSSQL,
    "extract-mysql": MYSQL,
    "extract-rest": REST,
    "extract-documents": DOCUMENTS,
    "extract-graph": GRAPH,
}

# Groups within a phase are independent and run concurrently. Stages within a group share their
# computation and commit in a single transaction.
PHASES = (
    (
        ("extract-mssql", "extract-mysql", "extract-rest"),
        ("extract-documents",),
        ("extract-graph",),
        ("rates",),
    ),
    (("star",),),
    (("rules",), ("targets",)),
)
STAGES = tuple(name for phase in PHASES for group in phase for name in group)


def refresh(
    warehouse: Warehouse,
    landing: Landing,
    run_id: str | None = None,
    stages: Iterable[str] = STAGES,
    period: Period | None = None,
) -> dict[str, dict | None]:
    """Run the selected stages still pending for `run_id`; return every stage's latest outcome.

    Each stage commits its outcome atomically with its tables, so calling again with the same ID
    resumes exactly where the run stopped. Without an ID, an interrupted run is resumed if there is
    one; otherwise a new run starts. Running a stage invalidates the outcomes of all later phases,
    because they depend on the data it replaces. A failure is recorded and re-raised, and later
    phases do not start. For `period`, see `rebuild_star`.
    """
    selected_stages = set(stages)
    if unknown_stages := selected_stages - set(STAGES):
        raise ValueError(
            f"unknown stages {sorted(unknown_stages)}; choose from {', '.join(STAGES)}"
        )
    with warehouse.transaction() as tx:
        run_id = run_id or (tx.mark(RUN_MARK) or {"run_id": uuid.uuid4().hex})["run_id"]
        tx.set_mark(RUN_MARK, {"run_id": run_id})
    for phase in PHASES:
        pending_groups = (
            [
                name
                for name in group
                if name in selected_stages
                and not _is_stage_complete(warehouse, run_id, name)
            ]
            for group in phase
        )
        jobs = [
            partial(_run_stage_group, warehouse, landing, run_id, period, names)
            for names in pending_groups
            if names
        ]
        if jobs:
            with warehouse.transaction() as tx:
                for downstream_stage in STAGES[STAGES.index(phase[-1][-1]) + 1 :]:
                    tx.clear_marks(_stage_marker_name(downstream_stage))
            run_concurrently(warehouse.spark, *jobs)
    with warehouse.transaction() as tx:
        tx.clear_marks(RUN_MARK)
        return {name: tx.mark(_stage_marker_name(name)) for name in STAGES}


def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Return row counts for the refreshed tables, with USD totals for facts and targets."""
    tables = {
        "staged_lines": (warehouse.read("staging_sales"), None),
        "dim_customer": (warehouse.read("dim_customer"), None),
        "dim_category": (warehouse.read("dim_category"), None),
        "dim_product": (warehouse.read("dim_product"), None),
        "fact_sales": (warehouse.read("fact_sales"), "line_total_usd"),
        "rejects": (warehouse.read("fact_rejects"), None),
        "rules": (active_rules(warehouse), None),
        "targets": (warehouse.read("sales_targets"), "target_usd"),
    }
    return union_all(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            (total(usd_column) if usd_column else F.lit(None).cast(MONEY_TYPE)).alias(
                "total_usd"
            ),
        )
        for name, (df, usd_column) in tables.items()
    )


def _is_stage_complete(warehouse: Warehouse, run_id: str, stage: str) -> bool:
    marker = warehouse.mark(_stage_marker_name(stage))
    return bool(marker) and marker["run_id"] == run_id and marker["outcome"] != FAILED


def _run_stage_group(
    warehouse: Warehouse,
    landing: Landing,
    run_id: str,
    period: Period | None,
    stages: list[str],
) -> None:
    """Run the given stages of one group and record each stage's outcome."""
    start_time = time.monotonic()
    try:
        with scratch_scope(warehouse.spark), warehouse.transaction() as tx:
            runnable_stages = [
                s for s in stages if s not in EXTRACTS or has_data(landing, EXTRACTS[s])
            ]
            _execute_stages(tx, landing, period, runnable_stages)
            record = {
                "run_id": run_id,
                "seconds": round(time.monotonic() - start_time, 1),
            }
            for name in stages:
                outcome = DONE if name in runnable_stages else SKIPPED
                tx.set_mark(_stage_marker_name(name), record | {"outcome": outcome})
    except Exception as error:
        record = {"run_id": run_id, "outcome": FAILED, "error": type(error).__name__}
        with warehouse.transaction() as tx:
            for name in stages:
                tx.set_mark(_stage_marker_name(name), record)
        raise
    log.info("%s took %.1f s", ", ".join(stages), record["seconds"])


def _execute_stages(
    warehouse: Warehouse, landing: Landing, period: Period | None, stages: list[str]
) -> None:
    match stages:
        case ["rates"]:
            upsert_manual_rates(warehouse, landing.table("exchange_rates"))
        case ["star"]:
            rebuild_star(warehouse, period=period)
        case ["rules"]:
            lines = basket_lines(read_warehouse_sales(warehouse))
            refresh_rules(warehouse, lines, get_product_names(warehouse))
        case ["targets"]:
            set_fixed_targets(warehouse, read_warehouse_sales(warehouse))
        case _:
            extract_stores(warehouse, landing, *(EXTRACTS[name] for name in stages))


def _stage_marker_name(stage: str) -> str:
    return f"refresh/{stage}"
