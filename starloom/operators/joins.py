"""Joins that handle data skew, where one key accounts for a large share of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import Keys, key_list, union_all

BLOCK_ROWS = 512
MAX_HOT_KEYS = 2000


def lookup(rows: DataFrame, table: DataFrame, on: Keys, how: str = "left") -> DataFrame:
    """Join `rows`, which may be skewed on a key (or null), to a `table` with few rows per key.

    Spark broadcasts the table only if its measured size allows. Otherwise both sides are shuffled
    and adaptive query execution (AQE) splits each skewed partition across tasks. AQE can only split
    inputs that come directly from a shuffle, so a table just aggregated on the join key, such as
    order totals joined back to their lines, would leave the hot key in one task. Also joining on a
    hash of the key forces a new shuffle on both sides, regardless of upstream partitioning. The hash
    appears only in the join condition: as a column it would add eight incompressible bytes per row.
    """
    keys = key_list(on)
    for key in keys:
        left_type, right_type = (
            df.schema[key].dataType.simpleString() for df in (rows, table)
        )
        if left_type != right_type:
            raise TypeError(
                f"join key {key} is {left_type} on one side and {right_type} on the other"
            )
    key_aliases = {key: f"_table_{key}" for key in keys}
    key_conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*key_aliases.values())
    reordered_df = rows.select(
        *keys, *(f"`{name}`" for name in rows.columns if name not in keys)
    )
    joined_df = reordered_df.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, hash_condition], how
    )
    return joined_df.drop(*key_aliases.values())


def no_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so a table that grows with sales volume is never broadcast via the driver.

    Spark estimates table size from compressed files, so a broadcast could be many times larger.
    """
    return table.hint("merge")


def split_hot_keys(
    rows: DataFrame, table: DataFrame, on: Keys
) -> list[tuple[DataFrame, DataFrame]]:
    """Split both sides of a `lookup` into hot keys, for a broadcast join, and all remaining keys.

    At most `MAX_HOT_KEYS` keys are collected to the driver, and the choice of keys does not affect
    the join result. Both sides are scanned more than once, so they should be materialized.
    """
    keys = key_list(on)
    hash_expr = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    (hot_hashes,) = (
        rows.selectExpr(f"{hash_expr} AS hash")
        .freqItems(["hash"], 1 / MAX_HOT_KEYS)
        .first()
    )
    hash_literals = ", ".join(f"{value}L" for value in hot_hashes)
    is_hot_key = F.expr(f"{hash_expr} IN ({hash_literals})" if hot_hashes else "false")
    keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    return [
        (
            rows.filter(is_hot_key),
            F.broadcast(table.filter(is_hot_key).filter(keys_not_null)),
        ),
        (rows.filter(~is_hot_key), no_broadcast(table)),
    ]


def skew_aware_lookup(
    rows: DataFrame, table: DataFrame, on: Keys, how: str = "left"
) -> DataFrame:
    """Run `lookup` on materialized tables without shuffling the rows that have hot keys."""
    return union_all(
        lookup(*sides, on, how) for sides in split_hot_keys(rows, table, on)
    )


def semi_join(rows: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key exists in `table`, which may contain duplicate keys."""
    return lookup(rows, table.select(*key_list(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, on: Keys) -> DataFrame:
    """Return the rows whose key does not exist in `table`, including rows with a null key."""
    return lookup(rows, table.select(*key_list(on)).distinct(), on, "left_anti")


def blocked_join(
    left: DataFrame, right: DataFrame, on: str, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Run a salted inner join for many-to-many keys, where the output is larger than the input.

    AQE detects skew from input partition sizes and would miss this case. Each key's right rows are
    salted into blocks of about `block_rows`, and its left rows are repartitioned and then replicated
    to every block, so one key's matches are produced by many tasks. The rows of `right` should be
    distinct.
    """
    block_counts = right.groupBy(on).agg(
        F.ceil(F.count("*") / block_rows).alias("_blocks")
    )
    salted_df = lookup(right, block_counts, on, "inner").select(
        *right.columns, F.pmod(F.xxhash64(*right.columns), "_blocks").alias("_block")
    )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated_df = (
        lookup(left, block_counts, on, "inner")
        .repartition(num_partitions, *left.columns)
        .select(
            *left.columns,
            F.explode(F.expr("sequence(0L, _blocks - 1)")).alias("_block"),
        )
    )
    return (
        replicated_df.repartition(num_partitions, on, "_block")
        .join(salted_df, [on, "_block"])
        .drop("_block")
    )
