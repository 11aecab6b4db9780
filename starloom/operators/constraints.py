"""Declarative constraints, validated by a Spark job because Parquet does not enforce them.

As in SQL, a null violates only a not-null constraint. Conditions and keys are Spark SQL expressions.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.frames import union_all
from starloom.operators.joins import anti_join, lookup


@dataclass(frozen=True)
class Check:
    """Each row must satisfy `condition`."""

    table: str
    name: str
    condition: str


@dataclass(frozen=True)
class Unique:
    """`key` must be unique. Every row with a duplicate key is reported."""

    table: str
    name: str
    key: Sequence[str]


@dataclass(frozen=True)
class ForeignKey:
    """The value of `column` must exist in the column of the same name in `parent`."""

    table: str
    name: str
    column: str
    parent: str


Constraint = Check | Unique | ForeignKey


def not_null(table: str, name: str, column: str) -> Check:
    """Build a NOT NULL constraint on `column`."""
    return Check(table, name, f"{column} IS NOT NULL")


def find_violations(
    read_table: Callable[[str], DataFrame], constraints: Iterable[Constraint]
) -> DataFrame:
    """Return one row per `table_name`, `row_id` (the table's first column) and violated `rule_name`.

    `read_table` loads a table by name. All `Check` constraints on a table share one scan.
    """
    constraints = list(constraints)
    all_violations = []
    for table in dict.fromkeys(constraint.table for constraint in constraints):
        df = read_table(table)
        df = df.withColumn("row_id", F.col(df.columns[0]))
        table_rules = [
            constraint for constraint in constraints if constraint.table == table
        ]
        violations = [
            _unique_violations(df, rule)
            for rule in table_rules
            if isinstance(rule, Unique)
        ]
        violations += [
            _foreign_key_violations(df, rule, read_table)
            for rule in table_rules
            if isinstance(rule, ForeignKey)
        ]
        checks = [rule for rule in table_rules if isinstance(rule, Check)]
        violations += [_check_violations(df, checks)] if checks else []
        all_violations.append(
            union_all(violations).select(F.lit(table).alias("table_name"), "*")
        )
    return union_all(all_violations).distinct()


def _check_violations(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    failed_checks = F.array(
        *(F.when(~F.expr(check.condition), check.name) for check in checks)
    )
    return df.select("row_id", F.explode(failed_checks).alias("rule_name")).dropna(
        subset="rule_name"
    )


def _unique_violations(df: DataFrame, rule: Unique) -> DataFrame:
    keys = [f"key_{index}" for index in range(len(rule.key))]
    keyed_df = (
        df.selectExpr("row_id", *rule.key).toDF("row_id", *keys).dropna(subset=keys)
    )
    duplicate_keys = keyed_df.groupBy(*keys).count().filter("count > 1").drop("count")
    return _with_rule_name(lookup(keyed_df, duplicate_keys, keys, "left_semi"), rule)


def _foreign_key_violations(
    df: DataFrame, rule: ForeignKey, read_table: Callable[[str], DataFrame]
) -> DataFrame:
    child_df = df.select("row_id", rule.column).filter(F.col(rule.column).isNotNull())
    return _with_rule_name(
        anti_join(child_df, read_table(rule.parent), rule.column), rule
    )


def _with_rule_name(df: DataFrame, rule: Constraint) -> DataFrame:
    return df.select("row_id", F.lit(rule.name).alias("rule_name"))
