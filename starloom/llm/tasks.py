"""Helpers for running NumPy code in Spark tasks on bounded-size batches.

Task functions return plain mappings from column names to arrays. They are deterministic, so a task
that is retried after an executor failure produces the same result.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starloom
from starloom.llm.arrays import sizes_to_offsets, run_offsets
from starloom.llm.texts import Texts, list_sizes
from starloom.session import configure, is_local

Columns = Mapping[str, Any]

SLICE_BYTES = 2**20
BATCH_BYTES = 8 * 2**20
PACKETS = "bucket long, packet binary"

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_workers(spark: SparkSession) -> SparkSession:
    """Limit the Arrow batch size and, in local mode, add the library to the workers' PYTHONPATH."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    worker_env = spark.sparkContext.environment
    import_root = str(Path(starloom.__file__).parents[1])
    paths = worker_env.get("PYTHONPATH", "").split(os.pathsep)
    if is_local(spark) and import_root not in paths:
        worker_env["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, import_root]))
    return configure(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def iter_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of a string or list column, each with about `size` bytes or elements."""
    is_nested = pa.types.is_nested(column.type)
    sizes = (
        list_sizes(column)
        if is_nested
        else pc.binary_length(column).fill_null(0).to_numpy()
    )
    for start, stop in pairwise(
        run_offsets(sizes_to_offsets(sizes)[:-1] // size).tolist()
    ):
        yield slice(start, stop)


def with_computed_columns(
    rows: DataFrame,
    function: Callable[..., Columns],
    input_cols: Sequence[Column | str],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying the vectorised `function` to `input_cols`.

    `function` must return one row per input row. Batches are split by calling `iter_slices` on the
    first input column. The other columns of `rows` stay in the JVM.
    """
    configure_arrow_workers(rows.sparkSession)
    arrow_schema = _to_arrow_schema(schema)

    def compute(*arrays: pa.Array) -> pa.Array:
        chunks = (
            function(*(array[row_slice] for array in arrays))
            for row_slice in iter_slices(arrays[0], size)
        )
        result = pa.concat_arrays(
            [
                _to_record_batch(chunk, arrow_schema).to_struct_array()
                for chunk in chunks
            ]
        )
        _release_memory()
        return result

    # Mark the UDF nondeterministic, or Spark duplicates it in every downstream filter on its result.
    compute_udf = F.arrow_udf(compute, schema).asNondeterministic()
    struct_col = unique_column_name(rows, "computed")
    output_cols = {name: F.col(struct_col)[name] for name in arrow_schema.names}
    return (
        rows.withColumn(struct_col, compute_udf(*input_cols))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `function` to each partition's iterator of Arrow batches, returning rows of `schema`."""
    configure_arrow_workers(rows.sparkSession)
    arrow_schema = _to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in function(batches)
        )
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    function: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call `function(batch, offsets)` on batches that each hold many complete, sorted groups.

    The caller must bound the group size. Keys must not be null.
    """

    def group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy(zero_copy_only=False) for key in keys))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = group_offsets(batch)[:-1]
            pending = [batch.slice(offsets[-1])]
            if offsets[-1]:
                yield from function(batch.slice(0, offsets[-1]), offsets)
        for batch in pending:
            yield from function(batch, group_offsets(batch))

    # Fix the partition count to prevent AQE coalescing: groups cost more than their size suggests.
    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order), process_partition, schema
    )


def pack_records(
    records: np.ndarray, partition_hashes: np.ndarray, num_buckets: int
) -> Columns:
    """Bucket fixed-size records by their 64-bit hash and pack each bucket into a `PACKETS` row.

    Shuffling one packet is much cheaper than shuffling each small record as its own row.
    """
    bucket_ids = ((partition_hashes >> 32) % num_buckets).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    offsets = run_offsets(bucket_ids[order])
    packets = Texts(records.take(order).view(np.uint8), offsets * records.itemsize)
    return {"bucket": bucket_ids[order[offsets[:-1]]], "packet": packets.to_arrow()}


def reduce_packets(
    rows: DataFrame,
    dtype: np.dtype,
    function: Callable[[np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle `PACKETS` rows by bucket and call `function` on all the records in each bucket."""

    def reduce_buckets(batch: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        packets = Texts.of(batch["packet"])
        for start, stop in pairwise(packets.offsets[offsets]):
            yield function(packets.data[start:stop].view(dtype))

    return map_groups(rows, ["bucket"], [], reduce_buckets, schema)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `rows`."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _release_memory() -> None:
    """Release unused memory to the OS; an idle Python worker would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_typed_array(values: Any, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.Array):
            return values.cast(
                options=pc.CastOptions(data_type, allow_invalid_utf8=True)
            )
        return pa.array(values, data_type)

    return pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in schema], schema
    )
