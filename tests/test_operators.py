"""Test the generic operators against plain Python results, using cluster-like query plans."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starloom.operators import constraints, joins, merge, ranking
from starloom.operators.components import connected_components
from tests.support import create_df, collect_tuples

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def get_largest_task_share(df) -> float:
    partition_sizes = Counter(
        df.select(F.spark_partition_id()).toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_number_rows_is_consecutive_and_ordered_across_partitions(spark):
    names = [
        None,
        "",
        "é",
        "Z",
        "𝒵",
        "ｚ",
        *(f"name {number}" for number in range(500)),
    ]
    df = create_df(spark, "name string", [(name,) for name in names]).repartition(5)
    numbered_df = ranking.number_rows(df, ["name"], "number", start=10)
    assert len(numbered_df.inputFiles()) > 1
    assert collect_tuples(numbered_df, "number", "name") == list(
        enumerate([None, *sorted(names[1:])], 10)
    )


def test_number_rows_handles_empty_input(spark):
    assert (
        collect_tuples(
            ranking.number_rows(spark.range(9).filter("id < 0"), ["id"], "number")
        )
        == []
    )


def test_row_number_per_key_handles_hot_key_across_partitions(spark):
    df = spark.range(900).selectExpr("greatest(id - 799, 0) div 2 AS key", "id")
    numbered_df = ranking.row_number_per_key(df, "key", [F.desc("id")], "place")
    key_counts, expected = Counter(), []
    for key, value in sorted(collect_tuples(df), reverse=True):
        key_counts[key] += 1
        expected.append((key, value, key_counts[key]))
    assert collect_tuples(numbered_df, "key", "id", "place") == sorted(expected)


def test_first_and_last_per_key_sort_nulls_first(spark):
    df = create_df(spark, "key int, place int", [(1, 2), (1, None), (1, 5), (None, 3)])
    first_df = ranking.first_per_key(df, "key", ["place"], count_as="competed")
    assert collect_tuples(first_df) == [(None, 3, 1), (1, None, 3)]
    assert collect_tuples(ranking.last_per_key(df, "key", ["place"])) == [
        (None, 3),
        (1, 5),
    ]


def test_lookup_splits_skewed_partition_when_joining_an_aggregate(spark, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "16",
        }
    )
    lines_df = spark.range(0, 60_000, 1, 12).selectExpr(
        "IF(id % 3 = 0, 0, id % 5000) AS order_id", "md5(string(id)) AS note"
    )
    counts_df = lines_df.groupBy("order_id").count()
    joined_df = joins.lookup(lines_df, counts_df, "order_id").filter(
        "length(note) + count > 0"
    )
    assert get_largest_task_share(joined_df) < 0.1


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id is bigint"):
        joins.lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), "id")


def test_null_keys_never_match_in_semi_and_anti_joins(spark):
    left_df = create_df(spark, "key int", [(1,), (1,), (2,), (None,)])
    right_df = create_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_tuples(joins.semi_join(left_df, right_df, "key")) == [(1,), (1,)]
    assert collect_tuples(joins.anti_join(left_df, right_df, "key")) == [(None,), (2,)]


def test_blocked_join_distributes_hot_key_across_partitions(spark):
    left_df = spark.range(200).selectExpr("id div 190 AS key", "id AS a")
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = joins.blocked_join(left_df, right_df, "key", block_rows=8)
    assert collect_tuples(joined_df, "a", "b") == collect_tuples(
        left_df.join(right_df, "key"), "a", "b"
    )
    assert get_largest_task_share(joined_df) < 0.5


def test_upsert_dimension_preserves_surrogate_keys_and_continues_sequence(spark):
    schema = "code string, id bigint, name string, since int"
    existing_df = create_df(spark, schema, [("a", 7, "A", 1), ("b", 3, "B", 1)])
    incoming_df = create_df(
        spark,
        "code string, name string, since int",
        [("b", None, 2), ("d", "D", 2), ("c", "C", 2)],
    )
    assert collect_tuples(
        merge.upsert_dimension(existing_df, incoming_df, "code", "id", ["name"])
    ) == [
        ("a", 7, "A", 1, "kept"),
        ("b", 3, None, 1, "updated"),
        ("c", 8, "C", 2, "inserted"),
        ("d", 9, "D", 2, "inserted"),
    ]


def test_upsert_dimension_sorts_only_inserted_rows(spark, monkeypatch):
    sorted_rows = []

    def spy_number_rows(df, *args):
        sorted_rows.extend(collect_tuples(df, "code"))
        return ranking.number_rows(df, *args)

    monkeypatch.setattr(merge, "number_rows", spy_number_rows)
    existing_df = spark.range(1, 101).selectExpr(
        "string(id) AS code", "id", "'old' AS name"
    )
    incoming_df = create_df(
        spark, "code string, name string", [("7", "new"), ("x", "new")]
    )
    merged_df = merge.upsert_dimension(existing_df, incoming_df, "code", "id", ["name"])
    assert (
        "rangepartitioning"
        not in merged_df._jdf.queryExecution().executedPlan().toString()
    )
    assert collect_tuples(merged_df.filter("name = 'new'"), "code", "id") == [
        ("7", 7),
        ("x", 101),
    ]
    assert sorted_rows == [("x",)]


def test_upsert_rejects_duplicate_keys(spark):
    df = create_df(spark, "code string, name string", [("a", "A"), ("a", "B")])
    with pytest.raises(PySparkException, match="holds a key twice"):
        merge.upsert(df.limit(1), df, "code", ["name"]).collect()


def test_connected_components_handles_long_chains_hubs_and_self_loops(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1150), 150)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600)),
        (9, 9),
        (8, None),
    ]
    edges += [(rng.randrange(100), rng.randrange(100)) for _ in range(60)]
    groups: list[set] = []
    for endpoints in (set(edge) for edge in edges if None not in edge):
        overlapping = [group for group in groups if group & endpoints]
        groups = [group for group in groups if not group & endpoints] + [
            endpoints.union(*overlapping)
        ]
    expected = [
        (node, min(group)) for group in groups for node in group if node != min(group)
    ]
    assert collect_tuples(
        connected_components(create_df(spark, "a int, b int", edges))
    ) == sorted(expected)


def test_find_violations_reports_each_violating_row(spark):
    tables = {
        "shops": create_df(spark, "shop_id int", [(1,)]),
        "tills": create_df(
            spark,
            "till_id int, shop_id int, code string",
            [
                (1, 1, "A"),
                (2, 1, "a"),
                (3, 2, "long"),
                (4, None, None),
                (5, None, None),
            ],
        ),
    }
    rules = [
        constraints.Unique("tills", "code_unique", ("lower(code)",)),
        constraints.ForeignKey("tills", "shop_exists", "shop_id", "shops"),
        constraints.Check("tills", "code_short", "length(code) = 1"),
        constraints.not_null("tills", "code_null", "code"),
    ]
    assert collect_tuples(
        constraints.find_violations(tables.get, rules), "row_id", "rule_name"
    ) == [
        (1, "code_unique"),
        (2, "code_unique"),
        (3, "code_short"),
        (3, "shop_exists"),
        (4, "code_null"),
        (5, "code_null"),
    ]
