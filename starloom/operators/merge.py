"""Upsert source rows into a target table while keeping surrogate keys stable."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName
from starloom.operators.frames import Keys, key_list
from starloom.operators.joins import no_broadcast
from starloom.operators.ranking import number_rows

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Keys,
    update_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge `source_df` into `target_df` on non-null keys and add each row's `outcome`.

    New keys are inserted with their source values. For matched keys, `update_cols` take the source
    value, even if null, and other columns are unchanged. Evaluating the result fails if `source_df`
    has duplicate keys, because the merge would be nondeterministic.
    """
    keys = key_list(keys)
    value_cols = [name for name in source_df.columns if name not in keys]
    unique_source_df = (
        source_df.groupBy(*keys)
        .agg(
            F.first(F.struct(*value_cols)).alias("_new"), F.count("*").alias("_copies")
        )
        .filter(
            f"CASE WHEN _copies > 1 THEN raise_error(concat('merge source holds a key twice: ', "
            f"to_json(struct({', '.join(keys)})))) ELSE true END"
        )
    )

    def build_merge_expr(name: str) -> str:
        if name not in value_cols:
            return name
        use_source = "_copies IS NOT NULL" if name in update_cols else "_stored IS NULL"
        return f"IF({use_source}, _new.{name}, {name}) AS {name}"

    outcome_expr = (
        f"CASE WHEN _stored IS NULL THEN '{INSERTED}' WHEN _copies IS NULL THEN '{KEPT}' "
        f"ELSE '{UPDATED}' END AS outcome"
    )
    joined_df = target_df.withColumn("_stored", F.lit(True)).join(
        unique_source_df, keys, "full"
    )
    return joined_df.selectExpr(*map(build_merge_expr, target_df.columns), outcome_expr)


def upsert_dimension(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Keys,
    id_column: str,
    update_cols: Sequence[str],
) -> DataFrame:
    """Upsert a dimension, preserving existing surrogate keys and assigning the next ones to new members.

    Only the new members are sorted for key assignment.
    """
    keys = key_list(keys)
    next_id = get_next_id(target_df, id_column)
    joined_df = source_df.join(
        no_broadcast(target_df.select(*keys, id_column)), keys, "left"
    )
    new_members = number_rows(
        joined_df.filter(F.col(id_column).isNull()), keys, id_column, next_id
    )
    existing_members = joined_df.filter(F.col(id_column).isNotNull())
    return upsert(
        target_df, new_members.unionByName(existing_members), keys, update_cols
    )


def find_new_members(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Keys,
    id_column: str,
    order: Sequence[ColumnOrName] | None = None,
) -> DataFrame:
    """Return the source rows (one per key) missing from a dimension, with the next surrogate keys."""
    new_members = source_df.join(no_broadcast(target_df), key_list(keys), "left_anti")
    return number_rows(
        new_members,
        order or key_list(keys),
        id_column,
        get_next_id(target_df, id_column),
    )


def get_next_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    max_id_row = df.select(id_column).orderBy(F.desc(id_column)).first()
    return max_id_row[0] + 1 if max_id_row else 1
