"""Tests for suffix sorting and substring deduplication, checked against brute force."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm.queries import repeated_passages
from starloom.llm.substring_dedup import remove_repeats
from starloom.llm.suffix_sort import deep_shallow_sort
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
)
from tests.support import create_df, collect_tuples


def brute_force_dedup(texts: list[str | None], min_length: int) -> list[tuple]:
    """Return (doc ID, removed byte count, removed span count, remaining bytes) for each text."""
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed_mask[start : start + min_length] = b"x" * min_length
            seen.add(data[start : start + min_length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                removed_mask.count(b"x"),
                len(re.findall(b"x+", removed_mask)),
                kept_bytes,
            )
        )
    return results


def run_substring_dedup(docs, **options) -> list[tuple]:
    deduplicated_df = remove_repeats(docs, **options)
    return collect_tuples(
        deduplicated_df.selectExpr("doc_id", "n_removed", "size(spans)", "kept_bytes")
    )


@given(
    st.lists(
        st.sets(st.tuples(st.integers(0, 39), st.sampled_from([0, 1, 255])), max_size=3)
    )
)
@settings(deadline=None, database=None)
def test_deep_shallow_sort_orders_suffixes_and_computes_lcp_array(mutations):
    suffixes = np.full((len(mutations), 40), 7, np.uint8)
    for row, row_mutations in zip(suffixes, mutations):
        for position, byte in row_mutations:
            row[position] = byte
    order, lcp = deep_shallow_sort(suffixes)
    sorted_suffixes = [row.tobytes() for row in suffixes[order]]
    assert sorted_suffixes == sorted(row.tobytes() for row in suffixes)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair))
        for pair in zip(sorted_suffixes, sorted_suffixes[1:])
    ]


@pytest.mark.parametrize(
    ("length", "bucket_suffixes"), [(100, 60_000), (100, 150), (9, 60_000)]
)
def test_deduplication_matches_brute_force(spark, length, bucket_suffixes):
    rng = random.Random(1)
    passage = generate_text(rng, 80)
    line = generate_text(rng, 30)[:85]
    long_text = generate_text(rng, 30_000)
    texts = [
        None,
        "",
        "short",
        passage,
        passage,
        replace_random_words(rng, passage, 2),
        "a" * 3000,
        "ab" * 400,
    ]
    texts += [
        long_text,
        long_text[70_000:70_400],
        "q" * 99,
        "q" * 100,
        "q" * 101,
        "é" * 300,
        "日本" * 90,
    ]
    texts += [
        "7" * 60,
        "7" * 60,
        f"{generate_text(rng, 20)} {passage} {generate_text(rng, 5)} {passage}",
    ]
    # Repeat one line in varying contexts; with small buckets it is treated as a frequent seed.
    texts += [
        f"{generate_text(rng, 5)} {line} {generate_text(rng, 5)}" for _ in range(400)
    ]
    actual = run_substring_dedup(
        documents(spark, texts), length=length, bucket_suffixes=bucket_suffixes
    )
    assert actual == brute_force_dedup(texts, length)


def test_handles_edge_case_ids_and_column_name_collisions(spark):
    text = generate_text(random.Random(2), 40)
    rows = [(-5, text, "a", 1), (-5, text, "a", 1), (None, text, "b", 2)]
    rows += [(3, text, "c", 3), (3, "", "d", 4)]
    deduplicated_df = remove_repeats(
        create_df(spark, "doc_id int, text string, start string, spans int", rows)
    )
    assert collect_tuples(deduplicated_df, "doc_id", "start", "kept_text") == [
        (None, "b", text),
        (-5, "a", text),
        (3, "c", ""),
    ]


def test_kept_text_excludes_partial_utf8_characters(spark):
    shared_text = "".join(map(str, range(70)))
    deduplicated_df = remove_repeats(
        documents(spark, [f"a{shared_text}é", f"b{shared_text}è."])
    )
    assert collect_tuples(deduplicated_df, "doc_id", "kept_bytes", "kept_text")[1] == (
        1,
        b"b\xa8.",
        "b.",
    )


def test_handles_empty_input(spark):
    assert run_substring_dedup(documents(spark, [])) == []


def test_query_matches_brute_force(spark, sample_folder):
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_removed, n_spans, kept_bytes in brute_force_dedup(
            read_document_texts(sample_folder), 100
        )
    ]
    assert collect_tuples(repeated_passages(spark, sample_folder)) == expected
