"""Tests for graph upserts, graph export and nested customer order queries."""

import json
from datetime import date
from decimal import Decimal

from starloom.graph import export, traversal, upserts
from starloom.sources.graph import Graph
from starloom.storage.schemas import EDGE_COLUMNS, NODE_COLUMNS
from tests.support import create_df, collect_tuples


def test_apply_requests_is_idempotent_and_preserves_existing_data(landing, warehouse):
    source_graph = Graph.from_landing(landing)

    def apply_all_requests():
        for endpoint in upserts.ENDPOINTS:
            upserts.apply_requests(
                warehouse, source_graph, landing.table("api_requests"), endpoint
            )
        stored_graph = upserts.load_graph(warehouse)
        return collect_tuples(stored_graph.nodes), collect_tuples(stored_graph.edges)

    nodes, edges = apply_all_requests()
    assert apply_all_requests() == (nodes, edges)
    assert len({node[:2] for node in nodes}) == len(nodes)
    assert set(collect_tuples(source_graph.edges)) < set(edges)
    for label, unchanged_property in (("Cliente", "email"), ("Producto", "precio")):
        before, after = (
            set(collect_tuples(graph.labelled(label, value=unchanged_property)))
            for graph in (source_graph, upserts.load_graph(warehouse))
        )
        assert before < after


def test_export_has_no_dangling_edges(landing, warehouse):
    export.export_history(warehouse, landing)
    graph = upserts.load_graph(warehouse)
    counts = traversal.count_nodes_and_edges(graph).collect()
    assert len(counts) == 7 and all(
        row.row_count == row.distinct_count for row in counts
    )
    assert not any(row.loose_count for row in counts if row.kind == "edge")
    order_dates = {
        json.loads(node.props_json).get("fecha") for node in graph.nodes.collect()
    }
    assert "2024-02-29" in order_dates


def test_get_customer_orders_returns_expected_nested_rows(spark):
    nodes = [
        ("c", "Cliente", {}),
        ("undated", "Orden", {"fecha": "soon"}),
        ("old", "Orden", {"fecha": "2024-03-01"}),
        ("tie-b", "Orden", {"fecha": "2024-03-02"}),
        ("tie-a", "Orden", {"fecha": "2024-03-02T10:00:00"}),
        ("cup", "Producto", {"nombre": "Taza"}),
        ("pot", "Producto", {}),
    ]
    edges = [
        *(
            ("REALIZO", "c", key, {})
            for key in ("undated", "old", "old", "tie-b", "tie-a", "gone")
        ),
        ("REALIZO", "stranger", "old", {}),
        *[("CONTIENE", "old", "cup", {"cantidad": 2, "precio_unit": "1.50"})] * 2,
        ("CONTIENTE", "tie-a", "pot", {"quantity": 3}),
        ("CONTIENE", "tie-b", "gone", {"cantidad": 1}),
        *(
            ("PERTENECE_A", "cup", category, {})
            for category in ("home", "gifts", "home", None)
        ),
    ]
    graph = Graph(
        create_df(
            spark,
            NODE_COLUMNS,
            [(key, label, json.dumps(props)) for key, label, props in nodes],
        ),
        create_df(
            spark,
            EDGE_COLUMNS,
            [
                (edge_type, None, src, None, dst, json.dumps(props))
                for edge_type, src, dst, props in edges
            ],
        ),
    )
    actual = [
        (*order, [tuple(item.values()) for item in items])
        for *order, items in collect_tuples(traversal.get_customer_orders(graph))
    ]
    cup_items = [
        ("cup", "Taza", category, 2, Decimal("1.50")) for category in ("gifts", "home")
    ]
    assert actual == [
        ("c", "old", date(2024, 3, 1), 3, cup_items),
        ("c", "tie-a", date(2024, 3, 2), 1, [("pot", None, None, None, None)]),
        ("c", "tie-b", date(2024, 3, 2), 2, []),
        ("c", "undated", None, 4, []),
    ]
