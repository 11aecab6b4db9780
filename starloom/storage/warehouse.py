"""A directory of Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory. A small versioned manifest in `_commits` then lists
the directories that make up each table, so readers see the state either before or after a job,
and a failed or killed job has no effect. Data is never overwritten or deleted.
"""

import json
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.errors import ConflictError, DataError
from starloom.operators.frames import empty_frame, union_all
from starloom.operators.ranking import last_per_key
from starloom.session import (
    PARQUET_CODEC,
    configure,
    run_concurrently,
    new_scratch_path,
)
from starloom.storage.files import Folder
from starloom.storage.schemas import TABLES

MARKERS_KEY = "_marks"
BLOCK_COLUMN = "key_block"
MAX_COMMIT_ATTEMPTS = 20

# Placeholder directory for an empty table. It holds only the schema and is immutable.
_EMPTY_WRITE_DIR = "write=empty"

# Serializes commits within this process. Across processes, commits rely on the file system's rename.
_commit_lock = threading.RLock()


class Warehouse:
    """The committed state of the tables under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self._files = Folder(spark, root)
        self.root = self._files.path

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def read(self, table: str, part: str | None = None) -> DataFrame:
        """Read a table or one named part of it. A table that was never written reads as empty."""
        return self._scan(table, self.folders(table, part))

    def read_blocks(self, table: str, blocks: Sequence[int]) -> DataFrame:
        """Read the given blocks of a table with a `block_key`, pruning all other partitions."""
        return self._scan(
            table, self.folders(table), F.col(BLOCK_COLUMN).isin(list(blocks))
        )

    def folders(self, table: str, part: str | None = None) -> list[str]:
        """List a table's directories for external readers; empty if it was never created."""
        write_paths = self.writes(table, part)
        empty_dir = f"{table}/{_EMPTY_WRITE_DIR}"
        if not write_paths and self._files.exists(empty_dir):
            return [f"{self.root}/{empty_dir}"]
        return write_paths

    def writes(self, table: str, part: str | None = None) -> list[str]:
        """List the directories written since a table was last truncated, replaced or compacted."""
        entries = self._entries(_key(table, part))
        return [
            f"{self.root}/{folder}"
            for folders in entries.values()
            for folder in folders
        ]

    def obsolete_folders(self) -> list[str]:
        """List unreferenced directories left behind by replaced data and failed jobs.

        They are safe to delete while no job is running; cleanup is left to the operator.
        """
        write_paths = self._files.matching("*/write=w*")
        state = self._latest()[1]
        table_folders = (
            folders for key, folders in state.items() if not key.startswith(MARKERS_KEY)
        )
        referenced_paths = {
            f"{self.root}/{folder}" for folders in table_folders for folder in folders
        }
        return sorted(set(write_paths) - referenced_paths)

    def mark(self, name: str) -> dict | None:
        """Return a progress marker committed with the tables, such as a stream's last batch ID."""
        key = _key(MARKERS_KEY, name)
        return self._entries(key).get(key)

    def row_counts(self, *tables: str) -> dict[str, int]:
        """Count the stored rows of each table in a single job."""
        tagged_df = union_all(
            self.read(name).select(F.lit(name).alias("name")) for name in tables
        )
        return dict.fromkeys(tables, 0) | dict(
            tagged_df.groupBy("name").count().collect()
        )

    @contextmanager
    def transaction(
        self, started_at: datetime | None = None
    ) -> Iterator["Transaction"]:
        """Open a transaction and commit it if the block exits without an exception.

        `started_at` is the load timestamp for rows and defaults to the current UTC time.
        """
        tx = Transaction(self, self._latest()[1], started_at)
        yield tx
        tx.check_unique_columns()
        with _commit_lock:
            if not any(self._try_commit(tx) for _ in range(MAX_COMMIT_ATTEMPTS)):
                raise ConflictError(
                    "other jobs keep committing first; run this one again"
                )

    def _scan(
        self, table: str, folders: list[str], predicate: Column | None = None
    ) -> DataFrame:
        table_def = TABLES[table]
        if not folders:
            return empty_frame(self.spark, table_def.schema)
        schema_ddl = (
            f"{table_def.columns}, {BLOCK_COLUMN} int"
            if table_def.block_key
            else table_def.columns
        )
        reader = self.spark.read.format(table_def.format).schema(schema_ddl)
        df = reader.option("basePath", f"{self.root}/{table}").load(folders)
        return (df if predicate is None else df.filter(predicate)).selectExpr(
            *table_def.schema.names
        )

    def _try_commit(self, tx: "Transaction") -> bool:
        version, state = self._latest()
        tx.check_unaffected_by(state)
        new_state = tx.applied_to(state)
        manifest_json = json.dumps(new_state, indent=1, sort_keys=True)
        return new_state == state or self._files.publish_text(
            _get_commit_path(version + 1), manifest_json
        )

    def _entries(self, key: str) -> dict:
        return _filter_by_prefix(self._latest()[1], key)

    def _latest(self) -> tuple[int, dict]:
        with _commit_lock:
            latest_filename = self._files.last_name("_commits/[0-9]*.json") or "0"
            version = int(latest_filename.removesuffix(".json"))
            manifest_json = (
                self._files.read_text(_get_commit_path(version)) if version else "{}"
            )
        return version, json.loads(manifest_json)


class Transaction(Warehouse):
    """A snapshot of the warehouse at the start of a job, plus the job's uncommitted changes."""

    def __init__(
        self, warehouse: Warehouse, base_state: dict, started_at: datetime | None = None
    ):
        self.spark = warehouse.spark
        self.root = warehouse.root
        self._files = warehouse._files
        self.started_at = started_at or datetime.now(UTC).replace(tzinfo=None)
        self._base = base_state
        self._changes: dict = {}
        self._used: set[str] = set()

    @property
    def stamp(self) -> Column:
        """The transaction's start time in UTC, used as the load timestamp for its rows."""
        return F.lit(self.started_at.isoformat()).cast("timestamp_ntz")

    @contextmanager
    def transaction(
        self, started_at: datetime | None = None
    ) -> Iterator["Transaction"]:
        """Reuse this transaction, so a nested job shares its caller's commit and timestamp."""
        yield self

    def replace(self, part: str | None = None, **tables: DataFrame) -> None:
        """Replace the contents of the given tables, or of the same named part of each."""
        for table, folder in self._write(tables).items():
            self.truncate(table, part)
            self._changes[_key(table, part)] = [folder]

    def append(self, **tables: DataFrame) -> None:
        """Append rows to tables without rewriting existing data."""
        for table, folder in self._write(tables).items():
            self._changes[table] = [*self._entries(table).get(table, []), folder]

    def last_write(self, table: str) -> DataFrame:
        """Read back from storage the rows written by a table's latest `append` or `replace`."""
        return self._scan(table, self.writes(table)[-1:])

    def create(self, *tables: str) -> None:
        """Write schema-only files so that external tools can read the tables while empty."""

        def write_schema(table: str) -> None:
            writer = empty_frame(self.spark, TABLES[table].schema).write.mode("append")
            writer.format(TABLES[table].format).save(
                f"{self.root}/{table}/{_EMPTY_WRITE_DIR}"
            )

        missing_tables = (
            name
            for name in tables
            if not self._files.last_name(f"{name}/{_EMPTY_WRITE_DIR}/part-*")
        )
        run_concurrently(
            self.spark, *(partial(write_schema, name) for name in missing_tables)
        )

    def truncate(self, table: str, part: str | None = None) -> None:
        """Truncate a table or one named part of it."""
        if table not in TABLES:
            raise KeyError(f"unknown table: {table}")
        key = _key(table, part)
        self._changes.update(dict.fromkeys(self._entries(key)) | {key: []})

    def compact(self, table: str, last_n: int | None = None) -> None:
        """Compact a table's appended directories, or only the `last_n` of them, into one.

        Changelogs are deduplicated to the latest row per key. Named parts are left unchanged.
        """
        table_def = TABLES[table]
        appended_folders = self._entries(table).get(table, [])
        folders_to_merge = appended_folders[-last_n:] if last_n else appended_folders
        if len(folders_to_merge) > 1:
            df = self._scan(
                table, [f"{self.root}/{folder}" for folder in folders_to_merge]
            )
            if table_def.change_key:
                df = last_per_key(df, table_def.change_key, table_def.version)
            folder = self._write_table(table, df.hint("rebalance"))
            self._changes[table] = [*appended_folders[: -len(folders_to_merge)], folder]

    def set_mark(self, name: str, value: Mapping) -> None:
        """Set a progress marker; see `mark`."""
        self._used.add(_key(MARKERS_KEY, name))
        self._changes[_key(MARKERS_KEY, name)] = dict(value)

    def clear_marks(self, name: str | None = None) -> None:
        """Clear one marker, or all by default, so streams and refreshes restart from scratch."""
        self._changes.update(dict.fromkeys(self._entries(_key(MARKERS_KEY, name))))

    def check_unique_columns(self) -> None:
        """Raise `DataError` if a table written by this job has duplicates in a unique column."""
        value_dfs = [
            self.read(table).selectExpr(
                f"'{table}.{column}' AS place", f"{column} AS value"
            )
            for table, table_def in TABLES.items()
            if any(_filter_by_prefix(self._changes, table).values())
            for column in table_def.unique
        ]
        if value_dfs:
            counts_df = union_all(value_dfs).groupBy("place", "value").count()
            if duplicate := counts_df.filter("count > 1").first():
                raise DataError(
                    f"{duplicate.place} would hold {duplicate.value!r} more than once"
                )

    def applied_to(self, state: dict) -> dict:
        """Return the committed `state` with this transaction's changes applied."""
        return {
            key: value
            for key, value in (state | self._changes).items()
            if value is not None
        }

    def check_unaffected_by(self, state: dict) -> None:
        """Raise `ConflictError` if any entry this job accessed has changed in the newer `state`."""
        for key in sorted(self._used):
            if _filter_by_prefix(state, key) != _filter_by_prefix(self._base, key):
                raise ConflictError(
                    f"{key} was changed by another job; run this one again"
                )

    def _entries(self, key: str) -> dict:
        self._used.add(key)
        return _filter_by_prefix(self.applied_to(self._base), key)

    def _write(self, tables: Mapping[str, DataFrame]) -> dict[str, str]:
        write_tasks = (
            partial(self._write_table, table, df) for table, df in tables.items()
        )
        return dict(
            zip(tables, run_concurrently(self.spark, *write_tasks), strict=True)
        )

    def _write_table(self, table: str, df: DataFrame) -> str:
        table_def = TABLES[table]
        folder = f"{table}/write=w{uuid.uuid4().hex}"
        df = table_def.conform(df)
        partition_col = table_def.partition_by
        if table_def.block_key:
            df = df.withColumn(BLOCK_COLUMN, table_def.block)
            partition_col = BLOCK_COLUMN
        if partition_col:
            writer = df.hint("rebalance", partition_col).write.partitionBy(
                partition_col
            )
        else:
            writer = df.write
        if table_def.format == "parquet":
            writer = writer.option("compression", PARQUET_CODEC)
        writer.format(table_def.format).save(f"{self.root}/{folder}")
        return folder


def _key(table: str, part: str | None) -> str:
    return f"{table}/{part}" if part else table


def _filter_by_prefix(state: dict, prefix: str) -> dict:
    return {
        key: value for key, value in state.items() if f"{key}/".startswith(f"{prefix}/")
    }


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
