"""Deduplicate, rank and number rows without sorting an entire group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName
from starloom.operators.frames import Keys, key_list
from starloom.operators.joins import lookup
from starloom.session import materialize

# Spark stores a row's index within its partition in the lower 33 bits of this id.
_ROW_INDEX_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def first_per_key(
    df: DataFrame,
    keys: Keys,
    order: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row per key by `order` (ascending, nulls first).

    This uses an aggregation, so each task shuffles only one row per key. `count_as` names an extra
    column holding the number of input rows for the key.
    """
    return _select_row_per_key(df, keys, F.min_by, order, count_as)


def last_per_key(
    df: DataFrame,
    keys: Keys,
    order: Sequence[ColumnOrName],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row per key by `order`; see `first_per_key`."""
    return _select_row_per_key(df, keys, F.max_by, order, count_as)


def top_n_per_key(
    df: DataFrame, keys: Keys, order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top `limit` rows per key, with a 1-based `rank_no`.

    Spark applies a constant limit (up to 1,000 by default) in every task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*key_list(keys)).orderBy(*order))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def top_n_rows(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `rank_no`, ranking only those rows in a single task."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(limit).withColumn("rank_no", rank)


def number_rows(
    df: DataFrame, order: Sequence[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers by `order`, which should have no ties.

    The rows are range-partitioned, sorted and materialized, so row numbers are stable across task
    retries. Only one count per partition is collected, to compute the partition offsets.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            f"{_ROW_INDEX_IN_PARTITION} AS _place",
        )
    )
    row_number = _partition_offset(partitioned_df) + F.col("_place") + start
    return partitioned_df.withColumn(output_col, row_number).drop("_range", "_place")


def row_number_per_key(
    df: DataFrame, keys: Keys, order: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number the rows of each non-null key from 1. A hot key can span many range partitions."""
    keys = key_list(keys)
    numbered_df = number_rows(df, [*keys, *order], output_col)
    key_offsets = numbered_df.groupBy(*keys).agg(F.min(output_col).alias("_first"))
    row_number = F.col(output_col) - F.col("_first") + 1
    return (
        lookup(numbered_df, key_offsets, keys)
        .withColumn(output_col, row_number)
        .drop("_first")
    )


def _partition_offset(partitioned_df: DataFrame) -> Column:
    """Return the row count of all preceding partitions. A single partition needs no count job."""
    if len(partitioned_df.inputFiles()) <= 1:
        return F.lit(0)
    counts = dict(partitioned_df.groupBy("_range").count().collect())
    sizes = (counts.get(index, 0) for index in range(max(counts, default=0)))
    offsets = ", ".join(f"{offset}L" for offset in accumulate(sizes, initial=0))
    return F.expr(f"array({offsets})[_range]")


def _select_row_per_key(
    df: DataFrame,
    keys: Keys,
    agg_func: Callable[[Column, Column], Column],
    order: Sequence[ColumnOrName],
    count_as: str | None,
) -> DataFrame:
    keys = key_list(keys)
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs: list[Column] = [
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    ]
    count_cols = [count_as] if count_as else []
    agg_exprs += [F.count("*").alias(name) for name in count_cols]
    return df.groupBy(*keys).agg(*agg_exprs).select(*keys, "_row.*", *count_cols)
