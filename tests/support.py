"""Helpers for building small inputs and comparing results."""

import importlib
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom import Warehouse
from starloom.catalog import get_all_queries
from starloom.sources.landing import LANDING_TABLES

QUERIES = get_all_queries()

# When set, queries reuse this warehouse instead of creating a new one.
standing_warehouse: ContextVar[Warehouse | None] = ContextVar(
    "standing_warehouse", default=None
)


@contextmanager
def one_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Share one warehouse across all queries in the block, like successive runs of a real job."""
    warehouse = Warehouse.scratch(spark)
    token = standing_warehouse.set(warehouse)
    try:
        yield warehouse
    finally:
        standing_warehouse.reset(token)


def submit_checks(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit `check` with the parameters of each selected test that uses the requesting fixture.

    Checks run concurrently because a single small Spark job leaves most cores idle. Yields the
    futures keyed by test node ID.
    """
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {test.nodeid: pool.submit(check, **test.callspec.params) for test in tests}
    pool.shutdown(cancel_futures=True)


def create_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_landing_file(landing_dir: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Append a Parquet part file to a landing table. Columns missing from a row are null."""
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(LANDING_TABLES[table].schema.toNullable())
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{part_number:04d}.parquet",
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only the given columns."""
    return _to_sorted_tuples(
        (df.select(*columns) if columns else df).toArrow().to_pylist()
    )


def run_sql(landing_dir: Path | str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for path in (
            Path(landing_dir) / f"{table}.parquet" for table in LANDING_TABLES
        ):
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def get_expected_rows(landing_dir: Path | str, query_name: str) -> pa.Table:
    """Run a query's reference SQL against a landing directory and return the result."""
    module = importlib.import_module(
        QUERIES[query_name].__module__.replace(".queries", ".sql")
    )
    return run_sql(landing_dir, getattr(module, query_name.upper()))


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns match in order and rows match in any order, with float tolerance."""
    assert actual.columns == expected.column_names
    actual_table = actual.toArrow()
    if _to_sorted_reprs(actual_table) == _to_sorted_reprs(expected):
        return
    actual_rows = _to_sorted_tuples(actual_table.to_pylist())
    expected_rows = _to_sorted_tuples(expected.to_pylist())
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"


def _to_sorted_reprs(table: pa.Table) -> list[str]:
    return sorted(map(repr, zip(*table.to_pydict().values())))


def _values_match(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return type(ours) is type(theirs) and ours == theirs


def _to_sorted_tuples(records: list[dict]) -> list[tuple]:
    return sorted((tuple(record.values()) for record in records), key=_sort_key)


def _sort_key(value: object) -> tuple:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    return (0,) if value is None else (1, value)
