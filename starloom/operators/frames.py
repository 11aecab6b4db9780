"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Keys = str | Iterable[str]


def key_list(keys: Keys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def single_row_frame(spark: SparkSession) -> DataFrame:
    """Return a single-row DataFrame for selecting literals."""
    return spark.range(0, 1, 1, 1)


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame in a form that lets the optimizer eliminate joins against it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")


def literal_frame(
    spark: SparkSession, col_name: str, values: Iterable[object]
) -> DataFrame:
    """Build a DataFrame from a few literal values, with each value's zero-based index in `place`."""
    return single_row_frame(spark).select(
        F.posexplode(F.lit(list(values))).alias("place", col_name)
    )
