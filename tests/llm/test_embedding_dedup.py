"""Tests for the multi-index and embedding clustering, checked against brute force."""

import numpy as np
import pytest

from starloom.llm.embedding_dedup import cluster_embeddings, measure_recall
from starloom.llm.multi_index import MultiIndex, normalize_vectors
from starloom.llm.queries import read_table, similar_embeddings
from tests.llm.corpus import find_connected_components
from tests.support import create_df, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def rotate_vectors(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    directions = rng.standard_normal(vectors.shape)
    directions = normalize_vectors(
        directions - (directions * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * directions


def build_input_and_expected(spark, vectors: np.ndarray, labels: np.ndarray):
    adjacency = (vectors @ vectors.T >= 0.93) & (labels[:, None] == labels)
    rows = zip(range(len(vectors)), (3 * vectors).tolist(), labels.tolist())
    return create_df(spark, EMBEDDINGS_SCHEMA, rows), find_connected_components(
        len(vectors), np.argwhere(np.triu(adjacency, 1)).tolist()
    )


def test_traverse_visits_each_cell_once_in_distance_order():
    rng = np.random.default_rng(1)
    codebook_a, codebook_b, vectors = (
        rng.standard_normal(shape) for shape in ((5, 3), (7, 2), (20, 5))
    )
    cells = np.column_stack(
        list(MultiIndex((codebook_a, codebook_b)).traverse(vectors))
    )
    centroids = np.array(
        [
            [*codeword_a, *codeword_b]
            for codeword_a in codebook_a
            for codeword_b in codebook_b
        ]
    )
    assert (
        cells == np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(axis=1)
    ).all()


def test_large_codebook_reaches_target_recall_on_held_out_pairs():
    rng = np.random.default_rng(5)
    sample, held_out = (
        normalize_vectors(rng.standard_normal((n_rows, 64))) for n_rows in (8192, 4000)
    )
    # Half of the sample is used for training, which gives eight vectors per codeword.
    index = MultiIndex.fit(sample, codewords=512, threshold=0.93, recall=0.99)
    cells = index.cells(held_out)
    neighbor_cells = index.cells(
        rotate_vectors(held_out, np.full(len(held_out), 0.93), rng)
    )
    assert ((cells == neighbor_cells[:, :1]) | (neighbor_cells == cells[:, :1])).any(
        axis=1
    ).mean() >= 0.98


def test_single_vector_index_uses_one_probe():
    assert (
        MultiIndex.fit(np.eye(4)[:1], codewords=1, threshold=0.93, recall=0.99).probes
        == 1
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((2000, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(
                base_vectors, rng.uniform(0.92, 0.95, len(base_vectors)), rng
            ),
        ]
    )
    embeddings_df, expected = build_input_and_expected(
        spark, vectors, np.arange(len(vectors)) % 2
    )
    clusters_df = cluster_embeddings(embeddings_df)
    actual_links = np.array(collect_tuples(clusters_df, "vec_id", "n_links"))[:, 1]
    expected_links = np.array(expected)[:, 1]
    assert (
        actual_links <= expected_links
    ).all() and actual_links.sum() >= 0.97 * expected_links.sum()
    assert measure_recall(embeddings_df, clusters_df) == pytest.approx(
        actual_links[::20].sum() / expected_links[::20].sum()
    )


def test_dense_cluster_link_counts_are_exact_with_small_blocks(spark):
    rng = np.random.default_rng(3)
    random_vectors = normalize_vectors(rng.standard_normal((300, 16)))
    dense_cluster = rotate_vectors(
        np.tile(random_vectors[0], (200, 1)), rng.uniform(0.94, 0.999, 200), rng
    )
    vectors = np.vstack(
        [random_vectors, dense_cluster, np.tile(dense_cluster[0], (100, 1))]
    )
    embeddings_df, expected = build_input_and_expected(
        spark, vectors, (np.arange(len(vectors)) % 5 == 0).astype(int)
    )
    clusters_df = cluster_embeddings(embeddings_df, target_recall=1, block_vectors=16)
    assert collect_tuples(clusters_df) == [
        (i, n_links, root, root == i) for i, (root, n_links) in enumerate(expected)
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(12, [1.0, 0.0], None), (13, [1.0, 0.0], None), (14, [1.0, 0.0], 2)]
    rows += [(20, [1e300, 0.0], 1), (21, [1e-300, 0.0], 1), (21, [1e-300, 0.0], 1)]
    rows += [(30, [1.0, 0.0, 0.0], 1), (31, [1.0, 0.1, 0.0], 1), (None, [1.0, 0.0], 1)]
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS kept", "2 AS node"
    )
    assert collect_tuples(cluster_embeddings(embeddings_df)) == [
        (None, 0, None, False),
        *((i, 0, i, True) for i in range(15)),
        (20, 1, 20, True),
        (21, 1, 20, False),
        (30, 1, 30, True),
        (31, 1, 30, False),
    ]


def test_handles_empty_input(spark):
    assert (
        collect_tuples(cluster_embeddings(create_df(spark, EMBEDDINGS_SCHEMA, [])))
        == []
    )


def test_query_returns_one_row_per_vector_and_reaches_target_recall(
    spark, sample_folder
):
    embeddings_df = read_table(spark, sample_folder, "embeddings")
    clusters_df = similar_embeddings(spark, sample_folder)
    assert collect_tuples(clusters_df, "vec_id") == collect_tuples(
        embeddings_df, "vec_id"
    )
    assert measure_recall(embeddings_df, clusters_df) >= 0.9
