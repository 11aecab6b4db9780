"""Tests for atomic warehouse transactions and for shared scratch storage and its cleanup."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom import session
from starloom.errors import ConflictError, DataError
from starloom.operators.ranking import number_rows
from starloom.plans import reset
from starloom.storage.files import Folder
from starloom.storage.schemas import TABLES
from tests.support import create_df, collect_tuples


def ledger(spark, *entries: str):
    return create_df(spark, "entry string", [(entry,) for entry in entries])


def entries(warehouse) -> list[str]:
    return [
        entry for (entry,) in collect_tuples(warehouse.read("load_ledger"), "entry")
    ]


def local(uri: str) -> Path:
    return Path(urlparse(uri).path)


def test_writes_are_visible_only_inside_transaction_until_commit(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(load_ledger=ledger(spark, "a"))
        assert (entries(tx), entries(warehouse)) == (["a"], [])
    assert entries(warehouse) == ["a"]


def test_failed_write_rolls_back_transaction(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(load_ledger=ledger(spark, "old"))
    with pytest.raises(PySparkException), warehouse.transaction() as tx:
        tx.replace(load_ledger=ledger(spark, "new"))
        tx.set_mark("job", {"done": True})
        tx.append(
            basket_lines=spark.range(1).selectExpr("id AS basket", "1 div id AS item")
        )
    assert entries(warehouse) == ["old"]
    assert warehouse.mark("job") is None


def test_reader_keeps_snapshot_when_table_is_replaced(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(load_ledger=ledger(spark, "old"))
    snapshot_df = warehouse.read("load_ledger")
    old_folders = warehouse.folders("load_ledger")
    with warehouse.transaction() as tx:
        tx.replace(load_ledger=ledger(spark, "new"))
        tx.set_mark("job", {"done": True})
    assert collect_tuples(snapshot_df, "entry") == [("old",)]
    assert warehouse.obsolete_folders() == old_folders


def test_concurrent_writes_to_different_partitions_both_commit(spark, warehouse):
    with warehouse.transaction() as outer_tx:
        outer_tx.replace("north", load_ledger=ledger(spark, "a"))
        with warehouse.transaction() as inner_tx:
            inner_tx.replace("south", load_ledger=ledger(spark, "b"))
    assert entries(warehouse) == ["a", "b"]


def test_commit_after_stale_read_raises_conflict(spark, warehouse):
    with pytest.raises(
        ConflictError, match="load_ledger"
    ), warehouse.transaction() as outer_tx:
        outer_tx.set_mark("count", {"rows": outer_tx.read("load_ledger").count()})
        with warehouse.transaction() as inner_tx:
            inner_tx.append(load_ledger=ledger(spark, "b"))
    assert warehouse.mark("count") is None


def test_append_rejects_missing_required_column(spark, warehouse):
    with pytest.raises(ValueError, match="entry"), warehouse.transaction() as tx:
        tx.append(load_ledger=spark.range(1))


def test_compaction_preserves_rows_in_single_folder(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(load_ledger=ledger(spark, "a"))
        tx.append(load_ledger=ledger(spark, "a", "b"))
        tx.compact("load_ledger")
    assert entries(warehouse) == ["a", "a", "b"]
    assert len(warehouse.folders("load_ledger")) == 1


def test_only_full_reset_truncates_rates(spark, warehouse):
    schema = "rate_date date, from_currency string, to_currency string, rate int"
    rates_df = create_df(spark, schema, [(date(2024, 1, 1), "CRC", "USD", 500)])
    with warehouse.transaction() as tx:
        tx.replace(load_ledger=ledger(spark, "a"), staging_rates=rates_df)
    counts = []
    for step in (reset.create_tables, reset.reset, reset.reset, reset.full_reset):
        step(warehouse)
        counts.append(
            tuple(warehouse.row_counts("load_ledger", "staging_rates").values())
        )
    assert counts == [(1, 1), (0, 1), (0, 1), (0, 0)]
    for name, table_spec in TABLES.items():
        assert (
            warehouse.read(name).schema.simpleString()
            == table_spec.schema.simpleString()
        )
    for name in ("fact_sales", "load_ledger", "basket_lines"):
        parquet_df = spark.read.parquet(*warehouse.folders(name))
        assert parquet_df.schema.simpleString() == TABLES[name].schema.simpleString()
        assert parquet_df.isEmpty()


def test_tolerates_missing_old_commit_files(spark, warehouse):
    for entry in "abcd":
        with warehouse.transaction() as tx:
            tx.append(load_ledger=ledger(spark, entry))
        if entry == "c":
            min(local(warehouse.root).glob("_commits/0*.json")).unlink()
    assert entries(warehouse) == list("abcd")


def test_commit_raises_conflict_after_max_retries(warehouse, monkeypatch):
    monkeypatch.setattr(Folder, "publish_text", lambda *args: False)
    with pytest.raises(
        ConflictError, match="keep committing"
    ), warehouse.transaction() as tx:
        tx.set_mark("job", {"done": True})


@pytest.mark.parametrize(
    ("table", "columns"),
    [
        ("dim_product", "product_number long, code string"),
        ("dim_customer", "customer_key long, email string"),
    ],
)
def test_append_rejects_duplicate_product_code_or_email(
    spark, warehouse, table, columns
):
    with warehouse.transaction() as tx:
        tx.append(**{table: create_df(spark, columns, [(1, "a")])})
    with pytest.raises(
        DataError, match="more than once"
    ), warehouse.transaction() as tx:
        tx.append(**{table: create_df(spark, columns, [(2, "b"), (3, "a")])})
    assert warehouse.row_counts(table) == {table: 1}


def test_ids_stay_contiguous_after_task_retries(spark, warehouse, like_a_cluster):
    @F.udf("bigint")
    def fail_first_attempt(value):
        if value % 100 == 50 and TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return value

    items_df = spark.range(0, 400, 1, 4).select(fail_first_attempt("id").alias("item"))
    numbered_df = number_rows(items_df, ["item"], "basket").withColumn(
        "item", fail_first_attempt("item")
    )
    with warehouse.transaction() as tx:
        tx.append(basket_lines=numbered_df)
    assert collect_tuples(warehouse.read("basket_lines")) == [
        (item + 1, item) for item in range(400)
    ]


def test_scratch_scope_deletes_only_its_own_folders(spark):
    unscoped_df = session.materialize(spark.range(1))
    with session.scratch_scope(spark):
        scoped_dfs = session.run_concurrently(
            spark, *[lambda: session.materialize(spark.range(1))] * 2
        )
    assert local(unscoped_df.inputFiles()[0]).exists()
    assert not any(local(df.inputFiles()[0]).exists() for df in scoped_dfs)


def test_narrow_materialize_coalesces_partitions_to_one_file_per_core(spark, settings):
    num_cores = spark.sparkContext.defaultParallelism
    settings({"spark.sql.shuffle.partitions": str(5 * num_cores)})
    df = spark.range(1000, numPartitions=5 * num_cores).selectExpr(
        "id", "spark_partition_id() task"
    )
    materialized_df = session.materialize(df, narrow=True)
    assert collect_tuples(materialized_df) == collect_tuples(df)
    assert len(materialized_df.inputFiles()) == num_cores
    assert (
        materialized_df.select("task", "_metadata.file_path").distinct().count()
        == 5 * num_cores
    )
    assert collect_tuples(session.materialize(df.filter("id < 0"), narrow=True)) == []


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    fake_spark = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match=session.CHECKPOINT_DIR):
        session.new_scratch_path(fake_spark, "step")
    fake_spark.conf[session.CHECKPOINT_DIR] = "hdfs:///shared/"
    assert session.new_scratch_path(fake_spark, "step").startswith(
        "hdfs:///shared/app/step-"
    )
