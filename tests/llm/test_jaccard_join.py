"""Tests for signature trees and the Jaccard similarity join, checked against brute force."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from starloom.llm import sql, tasks
from starloom.llm.jaccard_join import drop_near_duplicates, jaccard_groups
from starloom.llm.queries import similar_documents
from starloom.llm.signature_tree import SignatureForest, fold_bitmaps, signature
from tests.llm.corpus import (
    run_corpus_sql,
    documents,
    replace_random_words,
    find_connected_components,
    generate_text,
)
from tests.support import assert_same_rows, create_df, collect_tuples


def find_similar_pairs(sets: list[set], threshold: Fraction) -> list[tuple[int, int]]:
    return [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if (overlap := len(left & right))
        and overlap >= threshold * (len(left) + len(right) - overlap)
    ]


def brute_force_clusters(
    texts: list[str | None], shingle_size: int, threshold: float
) -> list[tuple]:
    shingle_sets = []
    for words in ((text or "").encode().lower().split() for text in texts):
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    components = find_connected_components(
        len(shingle_sets), find_similar_pairs(shingle_sets, Fraction(str(threshold)))
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), *component)
        for doc_id, component in enumerate(components)
    ]


def test_signature_tree_finds_all_similar_pairs_and_prunes_dissimilar_pairs():
    rng = random.Random(3)
    sets = [
        {rng.getrandbits(64) for _ in range(rng.randint(40, 64))} for _ in range(150)
    ]
    sets += [
        set(rng.sample(sorted(hashes), len(hashes) - rng.randint(0, 12)))
        for hashes in sets
    ]
    sets.sort(key=len)
    signatures = b"".join(
        signature(np.array(sorted(hashes), np.uint64), 512) for hashes in sets
    )
    bitmaps = fold_bitmaps(
        np.frombuffer(signatures, np.uint64), np.full(len(sets), 8), 256
    )
    sizes = np.array(list(map(len, sets)))
    tree_ids = np.array([0])
    forest = SignatureForest(
        bitmaps, sizes, np.zeros_like(sizes), np.array([len(sets)])
    )
    candidates = [
        pair
        for batch in forest.candidates(tree_ids, tree_ids, Fraction(4, 5))
        for pair in zip(*batch)
    ]
    assert set(find_similar_pairs(sets, Fraction(4, 5))) <= set(candidates)
    assert len(set(candidates)) == len(candidates) <= 150


@pytest.mark.parametrize(
    ("width", "threshold", "block"), [(4, 0.85, 512), (5, 0.8, 16), (1, 0.4, 40)]
)
def test_clusters_match_brute_force(spark, width, threshold, block):
    rng = random.Random(4)
    base_text = generate_text(rng, 132)
    boilerplate = generate_text(rng, 40)
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "oNE\t",
        "one two",
        "É",
        "é",
        long_text,
        replace_random_words(rng, long_text, 300),
    ]
    texts += [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(150)
    ]
    texts += [" ".join(base_text.split()[:size]) for size in range(100, 132, 3)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 9))}" for _ in range(60)
    ]
    # Sliding windows link transitively; sharing 17 of 20 shingles is exactly at the 0.85 threshold.
    texts += [
        " ".join(f"w{n}" for n in range(start, start + 60))
        for start in range(120, 0, -4)
    ]
    texts += [" ".join(f"v{n}" for n in range(size)) for size in (23, 20, 19)]
    docs = documents(spark, texts)
    expected = brute_force_clusters(texts, width, threshold)
    assert collect_tuples(jaccard_groups(docs, width, threshold, block)) == expected
    without_link_counts_df = jaccard_groups(
        docs, width, threshold, block, count_links=False
    )
    assert collect_tuples(without_link_counts_df) == [row[:-1] for row in expected]


def test_large_near_duplicate_cluster_shuffles_linear_row_count(spark, monkeypatch):
    rng = random.Random(20)
    shuffled_row_counts = []
    original_map_groups = tasks.map_groups
    text = generate_text(rng, 200)
    docs = documents(spark, [replace_random_words(rng, text, 1) for _ in range(4000)])

    def spy_map_groups(df, keys, *args):
        if "low" in keys:
            shuffled_row_counts.append(df.count())
        return original_map_groups(df, keys, *args)

    monkeypatch.setattr(tasks, "map_groups", spy_map_groups)
    clusters_df = jaccard_groups(docs, block_documents=100, count_links=False)
    assert collect_tuples(clusters_df, "component_id") == [(0,)] * 4000
    assert 4000 <= sum(shuffled_row_counts) < 2 * 4000


def test_handles_skew_from_exact_duplicates(spark):
    rng = random.Random(5)
    text = " ".join(f"w{n}" for n in range(30))
    texts = (
        [text] * 3000
        + [f"{text} more", f"less {text}"]
        + [generate_text(rng, 12) for _ in range(6000)]
    )
    actual = collect_tuples(
        jaccard_groups(documents(spark, texts)), "doc_id", "component_id", "n_links"
    )
    assert actual == [
        (n, 0, 3001) if n < 3002 else (n, n, 0) for n in range(len(texts))
    ]


def test_handles_edge_case_ids_and_column_name_collisions(spark):
    rows = [
        (-2, "a b", 1, "x"),
        (-2, "a b", 1, "x"),
        (None, "a b", 2, "y"),
        (7, "A B", 3, "z"),
    ]
    docs = create_df(
        spark, "doc_id int, text string, component_id int, size string", rows
    )
    assert collect_tuples(jaccard_groups(docs)) == [
        (None, 1, None, 0),
        (-2, 1, -2, 1),
        (7, 1, -2, 1),
    ]
    assert collect_tuples(drop_near_duplicates(docs)) == rows[:1]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_input_and_empty_texts(spark, texts):
    assert collect_tuples(
        jaccard_groups(documents(spark, texts))
    ) == brute_force_clusters(texts, 5, 0.8)


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_corpus_sql(sample_folder, sql.SIMILAR_DOCUMENTS)
    assert_same_rows(similar_documents(spark, sample_folder), expected)
