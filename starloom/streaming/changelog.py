"""Remembering earlier batches in tables instead of in executor state.

Rows may arrive again, or late, after any length of time, so no watermark could ever expire state.
What a batch needs to know is looked up in the stored tables, and what it changes is appended.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import Keys
from starloom.operators.joins import anti_join, semi_join
from starloom.operators.ranking import last_per_key
from starloom.storage.schemas import TABLES
from starloom.storage.warehouse import Transaction, Warehouse

# So many folders of a table are merged into one, and so many of those again, and so on.
COMPACT_AFTER = 8


def read_matching_rows(
    warehouse: Warehouse, table: str, batch: DataFrame, keys: Keys
) -> DataFrame:
    """The stored rows that have one of a batch's keys, of which the table's `block_key` is one.

    Only the blocks that the batch touches are read, so a late row costs one more block. A batch
    that is small enough is broadcast, and then those blocks are not shuffled either.
    """
    declared = TABLES[table]
    if declared.block_key and warehouse.writes(table):
        blocks = [
            block for (block,) in batch.select(declared.block).distinct().collect()
        ]
        return semi_join(warehouse.read_blocks(table, blocks), batch, keys)
    return semi_join(warehouse.read(table), batch, keys)


def filter_new_rows(
    warehouse: Warehouse, table: str, batch: DataFrame, keys: Keys
) -> DataFrame:
    """The rows of a batch whose key no earlier batch has put into a table."""
    return anti_join(batch, read_matching_rows(warehouse, table, batch, keys), keys)


def read_current_rows(
    warehouse: Warehouse, table: str, batch: DataFrame | None = None
) -> DataFrame:
    """The current row of every key of a change log, or only of the keys in `batch`."""
    declared = TABLES[table]
    if batch is None:
        rows = warehouse.read(table)
    else:
        rows = read_matching_rows(warehouse, table, batch, declared.change_key)
    # A folder, whether of one batch or compacted, holds each key once.
    if len(warehouse.writes(table)) > 1:
        rows = last_per_key(rows, declared.change_key, declared.version)
    return rows


def append_changes(tx: Transaction, table: str, rows: DataFrame, batch_id: int) -> None:
    """Upsert rows, at most one per key, by appending them, so that no other key is rewritten."""
    append_batch(tx, **{table: rows.withColumn("batch_id", F.lit(batch_id))})


def append_batch(tx: Transaction, **tables: DataFrame) -> None:
    """Append a batch's rows, and merge the newest folders like the carries of a counter.

    Both the number of a table's folders and how often a row is rewritten grow only with the
    logarithm of the number of batches.
    """
    tx.append(**tables)
    for table in tables:
        mark = f"batches/{table}"
        batches = (tx.mark(mark) or {"count": 0})["count"] + 1
        tx.set_mark(mark, {"count": batches})
        newest = 1
        while batches % COMPACT_AFTER == 0:
            batches //= COMPACT_AFTER
            newest += COMPACT_AFTER - 1
        tx.compact(table, newest)
