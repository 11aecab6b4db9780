"""Tests that decontamination finds exact n-gram matches and leaves clean documents unchanged."""

import random

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import decontamination, sql
from starloom.llm.decontamination import decontaminate, find_contamination
from starloom.llm.queries import benchmark_contamination
from starloom.llm.texts import NOT_ALPHANUMERIC, Texts, Words
from tests.llm.corpus import run_corpus_sql, documents, generate_text
from tests.support import assert_same_rows, create_df, collect_tuples

# Synthetic benchmark data.
BENCHMARK_ITEMS = [
    (2, "One two, three four five."),
    (10, "two three four"),
    (10, "two three four"),
    (7, "Solo-word"),
    (8, "?!"),
    (9, None),
    (None, "no id here"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id long, text string", items)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 25])
def test_reports_hit_counts_matched_items_and_clean_text(spark, broadcast_bytes):
    long_text = generate_text(random.Random(6), 300_000)
    texts = [
        "É one TWO_three; four! end",
        "one two",
        "three four",
        None,
        "",
        "solo word solo word",
    ]
    texts += ["soloword no id here.", f"{long_text} three four five"]
    result = find_contamination(
        documents(spark, texts), benchmark(spark), 3, broadcast_bytes
    )
    assert collect_tuples(
        result, "doc_id", "n_words", "n_hit", "items", "clean_text"
    ) == [
        (0, 6, 4, ["10", "2"], "É ! end"),
        (1, 2, 0, [], "one two"),
        (2, 2, 0, [], "three four"),
        (3, 0, 0, [], None),
        (4, 0, 0, [], ""),
        (5, 4, 4, ["7"], " "),
        (6, 4, 3, [], "soloword ."),
        (7, 300_003, 3, ["2"], f"{long_text} "),
    ]


def test_hash_collisions_are_not_matches(monkeypatch):
    def constant_hashes(hashes, width):
        return np.ones(max(len(hashes) - width + 1, 0), np.uint64)

    monkeypatch.setattr(decontamination, "window_hashes", constant_hashes)
    ngram_index = decontamination._NgramIndex(
        pa.table({"item_id": ["a"], "text": ["ab c"]}), 2
    )
    words = Words.of(Texts.of(pa.array(["a bc ab c"])), NOT_ALPHANUMERIC)
    assert list(ngram_index.occurrences(words)) == [(0, 2, 3, {"a"})]


def test_removes_documents_or_spans_and_preserves_other_columns(spark):
    rows = [(None, "clean", 1, "a"), (None, "clean", 1, "a"), (1, None, 2, "b")]
    rows += [(2, "one two three", 3, "c"), (3, "a b c d one two three", 4, "d")]
    docs = create_df(spark, "doc_id long, text string, n_hit int, row string", rows)
    assert collect_tuples(decontaminate(docs, benchmark(spark), 3)) == rows[:3]
    lenient_result = decontaminate(docs, benchmark(spark), 3, max_hit_share=0.5)
    assert collect_tuples(lenient_result) == [*rows[:3], (3, "a b c d ", 4, "d")]


def test_handles_empty_tables(spark):
    assert (
        collect_tuples(find_contamination(documents(spark, []), benchmark(spark))) == []
    )
    assert collect_tuples(
        decontaminate(documents(spark, ["a"]), benchmark(spark, []))
    ) == [(0, "a")]


def test_query_matches_reference_sql_without_shuffle(spark, sample_folder):
    result = benchmark_contamination(spark, sample_folder)
    assert_same_rows(result, run_corpus_sql(sample_folder, sql.BENCHMARK_CONTAMINATION))
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
