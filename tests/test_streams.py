"""Test that streams reach the same final state regardless of batching, duplicates or restarts."""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from starloom import Landing
from starloom.baskets.store import active_rules
from starloom.plans.reset import reset
from starloom.storage.schemas import IDS_PER_BLOCK
from starloom.streaming import baskets, changelog, dimensions, sales
from starloom.streaming.runner import StreamJob
from tests.odd_landing import generate_edge_case_tables
from tests.support import (
    QUERIES,
    assert_same_rows,
    write_landing_file,
    get_expected_rows,
    create_df,
    one_warehouse,
    submit_checks,
    collect_tuples,
)

STREAM_SOURCE_TABLES = {
    "stream_rules_refresh": {"fact_history"},
    "stream_cart_recommendations": {"api_requests"},
    "rate_daily_update_stream": {"rate_responses"},
    "stream_customer_dimension": {"store_customers"},
    "stream_daily_sales": {"fact_history"},
    "stream_document_facts": {"doc_orders"},
    "stream_order_detail_match": {"store_orders", "store_order_details"},
    "stream_order_requests": {"api_requests"},
}
DELIVERY_COUNT = 3


def drop_last_checkpoint_commit(warehouse) -> None:
    """Simulate a crash between the warehouse commit and Spark's checkpoint commit."""
    (commits_dir,) = Path(urlparse(warehouse.root).path).glob("_streams/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def validate_customer_keys(
    customers_df, previous_keys: dict[str, int]
) -> dict[str, int]:
    """Assert that surrogate keys are unique, consecutive and stable, and return them by email.

    Keys depend on arrival order, so the reference SQL cannot predict them.
    """
    keys = dict(collect_tuples(customers_df, "email", "customer_key"))
    assert sorted(keys.values()) == list(range(1, len(keys) + 1))
    assert previous_keys.items() <= keys.items()
    return keys


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_stream(name: str) -> None:
        folder = root / name
        tables = generate_edge_case_tables()
        for table, rows in tables.items():
            random.Random(1).shuffle(rows)
            if table not in STREAM_SOURCE_TABLES[name]:
                write_landing_file(folder, table, rows)
        keys: dict[str, int] = {}
        with one_warehouse(spark) as warehouse:
            for delivery in range(DELIVERY_COUNT):
                for table in STREAM_SOURCE_TABLES[name]:
                    write_landing_file(
                        folder, table, tables[table][delivery::DELIVERY_COUNT]
                    )
                state_df, expected = QUERIES[name](
                    spark, str(folder)
                ), get_expected_rows(folder, name)
                if "customer_key" in state_df.columns:
                    keys = validate_customer_keys(state_df, keys)
                    state_df, expected = state_df.drop("customer_key"), expected.drop(
                        ["customer_key"]
                    )
                assert_same_rows(state_df, expected)
                if delivery == 1:
                    drop_last_checkpoint_commit(warehouse)

    yield from submit_checks(request, check_stream)


@pytest.mark.parametrize("name", STREAM_SOURCE_TABLES)
def test_stream_matches_reference_sql_after_each_delivery_and_crash(
    request, interrupted_runs, name
):
    interrupted_runs[request.node.nodeid].result()


def test_late_arriving_older_account_updates_customer_attributes(
    spark, tmp_path, warehouse
):
    # The accounts are synthetic test data.
    def make_account(customer_id: int, email: str, year: int) -> dict:
        return {
            "customer_id": customer_id,
            "email": email,
            "loaded_at": datetime(year, 1, 1),
        }

    write_landing_file(
        tmp_path,
        "store_customers",
        [make_account(1, "zoe@x.example", 2025), make_account(2, "-", 2025)],
    )
    job = dimensions.customer_dimension(
        Landing(spark, str(tmp_path)).stream("store_customers")
    )
    job.catch_up(warehouse)
    late_accounts = [
        make_account(3, "ZOE@x.example", 2024),
        make_account(4, "al@x.example", 2025),
    ]
    write_landing_file(
        tmp_path,
        "store_customers",
        [*late_accounts, make_account(1, "zoe@x.example", 2025)],
    )
    job.catch_up(warehouse)
    customers_df = changelog.read_current_rows(warehouse, "live_customers")
    assert collect_tuples(
        customers_df, "customer_key", "email", "first_customer_id", "account_count"
    ) == [
        (1, "zoe@x.example", 3, 2),
        (2, "al@x.example", 4, 1),
    ]
    assert collect_tuples(warehouse.read("customer_accounts")) == [
        (1, 1),
        (3, 1),
        (4, 2),
    ]
    assert collect_tuples(warehouse.read("rejected_accounts"), "customer_id") == [(2,)]


def test_totals_are_correct_after_failed_batch_compaction_and_reset(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(changelog, "COMPACT_AFTER", 3)
    sale = {"sale_date": date(2024, 1, 1), "quantity": 1, "line_total_usd": Decimal(10)}
    for sale_id in range(3):
        write_landing_file(tmp_path, "fact_history", [{"sale_id": sale_id, **sale}])
    landing = Landing(spark, str(tmp_path))
    job = sales.daily_sales(
        landing.stream("fact_history", 1), landing.table("exchange_rates")
    )

    def fail_second_batch(tx, batch_df, batch_id):
        job.apply_batch(tx, batch_df, batch_id)
        if batch_id == 1:
            raise OSError("the job is killed")

    def collect_totals():
        return collect_tuples(
            changelog.read_current_rows(warehouse, "daily_sales"),
            "sale_count",
            "total_usd",
        )

    with pytest.raises(StreamingQueryException):
        StreamJob(job.name, job.rows, fail_second_batch, job.output_mode).catch_up(
            warehouse
        )
    assert collect_totals() == [(1, 10)]
    job.catch_up(warehouse)
    assert (collect_totals(), len(warehouse.folders("daily_sales"))) == ([(3, 30)], 1)
    reset(warehouse)
    job.catch_up(warehouse)
    assert collect_totals() == [(3, 30)]


def test_batch_prunes_partitions_and_compaction_limits_folder_count(
    spark, warehouse, monkeypatch
):
    def make_details(*blocks: int, offset: int = 0):
        rows = [(block * IDS_PER_BLOCK + offset, 1) for block in blocks]
        return create_df(spark, "detail_id long, order_id long", rows).distinct()

    monkeypatch.setattr(changelog, "COMPACT_AFTER", 3)
    folder_counts = []
    for block in (5, 6, 1, 7, 8, 0, 9, 2, 3, 4):
        with warehouse.transaction() as tx:
            new_df = changelog.filter_new_rows(
                tx, "assembled_details", make_details(block, 5), "detail_id"
            )
            changelog.append_batch(tx, assembled_details=new_df)
        folder_counts.append(len(warehouse.folders("assembled_details")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert collect_tuples(warehouse.read("assembled_details")) == collect_tuples(
        make_details(*range(10))
    )

    # Corrupt all partitions the batch does not need, so the read fails unless they are pruned.
    for file in Path(urlparse(warehouse.root).path).rglob("part-*.parquet"):
        if file.parent.name not in ("key_block=1", "key_block=9"):
            file.write_bytes(b"not parquet")
    batch_df = make_details(1, 9).union(make_details(9, offset=1))
    new_df = changelog.filter_new_rows(
        warehouse, "assembled_details", batch_df, "detail_id"
    )
    assert collect_tuples(new_df) == collect_tuples(make_details(9, offset=1))


def test_rules_are_mined_once_per_refresh_and_only_after_a_change(
    spark, tmp_path, warehouse
):
    for product_id in (1, 2, 1):
        write_landing_file(
            tmp_path,
            "fact_history",
            [{"order_id": 1, "product_id": product_id, "quantity": 1}],
        )
    write_landing_file(
        tmp_path, "fact_history", [{"order_id": 2, "product_id": 1, "quantity": 1}]
    )
    job = baskets.rule_refresh(Landing(spark, str(tmp_path)).stream("fact_history", 1))
    for _ in range(2):
        job.catch_up(warehouse)
        rules = collect_tuples(
            active_rules(warehouse),
            "rule_id",
            "antecedent_ids",
            "support",
            "confidence",
        )
        assert rules == [(1, "1", 0.5, 0.5), (2, "2", 0.5, 1)]
