"""Tests for exchange clustering and class-based language model scoring."""

import random
import zlib
from collections import Counter
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from starloom.llm import class_lm
from starloom.llm.class_lm import score_texts, train_class_model
from starloom.llm.queries import language_model_scores
from starloom.llm.word_classes import count_class_bigrams, exchange_clustering
from tests.llm.corpus import column, documents, read_document_texts
from tests.support import create_df, collect_tuples


def tokens(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [""]


def generate_sentence(rng: random.Random) -> str:
    return " ".join(f"w{category}{rng.randrange(20):02d}" for category in "abcabc")


@pytest.fixture(scope="module")
def grammar(spark):
    rng = random.Random(13)
    texts = [generate_sentence(rng) for _ in range(1500)] + [None, "Rare " + "x" * 100]
    return texts, train_class_model(documents(spark, texts), classes=4, core_words=50)


def test_exchange_clustering_reaches_local_optimum():
    rng = np.random.default_rng(4)
    sequence = rng.zipf(1.5, 3000) % 15
    bigrams = np.zeros((15, 15))
    np.add.at(bigrams, (np.roll(sequence, 1), sequence), 1)

    def log_likelihood(candidate: np.ndarray) -> float:
        class_bigrams = count_class_bigrams(bigrams, candidate, 5)
        pair_counts = class_bigrams[class_bigrams > 0]
        class_counts = class_bigrams.sum(axis=1)[class_bigrams.any(axis=1)]
        return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(
            class_counts
        )

    assignments = exchange_clustering(bigrams, 5)
    neighbors = (
        np.where(np.arange(15) == w, c, assignments)
        for w in range(1, 15)
        for c in range(1, 5)
    )
    assert max(map(log_likelihood, neighbors)) == pytest.approx(
        log_likelihood(assignments), abs=1e-6
    )


def test_assigns_core_and_non_core_words_to_correct_class(grammar):
    word_classes = collect_tuples(
        grammar[1].vocabulary.filter("word LIKE 'w%'"), "word", "word_class"
    )
    category_classes = {(word[1], class_id) for word, class_id in word_classes}
    assert (
        len(word_classes) == 60
        and len(category_classes)
        == len({class_id for _, class_id in category_classes})
        == 3
    )


def test_scores_match_reference_implementation(spark, grammar):
    texts, model = grammar
    word_to_class = dict(collect_tuples(model.vocabulary, "word", "word_class"))
    word_counts = Counter(token for text in texts for token in tokens(text))
    class_sizes = Counter(word_to_class.values())
    class_counts = Counter(map(word_to_class.get, word_counts.elements()))
    transitions = Counter(
        p
        for text in texts
        for p in pairwise(map(word_to_class.get, ["", *tokens(text)]))
    )

    def log_probability(prev_word: str, word: str) -> float:
        prev_class = word_to_class[prev_word]
        word_class = word_to_class[word]
        emission = (word_counts[word] + 0.5) / (
            class_counts[word_class] + 0.5 * (class_sizes[word_class] + 1)
        )
        return log10(
            emission
            * (transitions[prev_class, word_class] + 0.5)
            / (class_counts[prev_class] + 0.5 * 4)
        )

    expected = [
        sum(log_probability(*p) for p in pairwise(["", *tokens(text)]))
        for text in texts
    ]
    assert column(
        score_texts(documents(spark, texts), model), "score"
    ) == pytest.approx(expected)


def test_broadcast_limit_does_not_affect_classes_or_scores(spark):
    rng = random.Random(14)

    def generate_word(category: str) -> str:
        return f"w{category}{rng.randrange(10) if rng.random() < 0.8 else rng.randrange(10, 30):02d}"

    docs = documents(
        spark,
        [" ".join(map(generate_word, "abcabc")) for _ in range(1500)] + [None, "rare"],
    )
    full_model, limited_model = (
        train_class_model(docs, 4, 30, limit) for limit in (2**21, 100)
    )
    assert (
        len(limited_model.lexicon.value.words)
        == 31
        < len(full_model.lexicon.value.words)
    )
    assert collect_tuples(limited_model.vocabulary) == collect_tuples(
        full_model.vocabulary
    )
    expected = column(score_texts(docs, full_model), "score")
    assert column(score_texts(docs, limited_model), "score") == pytest.approx(expected)


def test_scores_non_broadcast_words_with_single_lookup(spark, monkeypatch):
    rng = random.Random(15)
    docs = documents(spark, [generate_sentence(rng) for _ in range(300)])
    model = train_class_model(docs, classes=80, core_words=30, frequent_words=10)
    assert len(model.lexicon.value.words) == 1
    original_lookup = class_lm.lookup
    lookup_calls = []

    def spy_lookup(df, *args):
        lookup_calls.append(df.columns)
        return original_lookup(df, *args)

    monkeypatch.setattr(class_lm, "lookup", spy_lookup)
    assert column(score_texts(docs, model), "n_known") == [7] * 300
    assert lookup_calls == [["row", "word", "context"]]


def test_scoring_depends_on_word_order_and_handles_edge_cases(spark, grammar):
    texts = [
        "wa01 wb01 wc01",
        "wc01 wb01 wa01",
        None,
        "never seen " * 200_000,
        "RARE",
        "RARE",
    ]
    docs = create_df(spark, "row long, text string", enumerate(texts)).selectExpr(
        "*", "'old' AS score"
    )
    scored = score_texts(docs, grammar[1]).orderBy("row").collect()
    counts = [(row.n_tokens, row.n_known) for row in scored]
    assert counts == [(4, 4), (4, 4), (1, 1), (400_001, 1), (2, 2), (2, 2)]
    assert scored[0].base_score == pytest.approx(scored[1].base_score)
    assert 100 * scored[0].perplexity < scored[1].perplexity
    assert scored[4].score == scored[5].score < 0


def test_handles_empty_tables(spark):
    model = train_class_model(documents(spark, []), core_words=4)
    assert collect_tuples(score_texts(documents(spark, []), model)) == []
    scored = score_texts(documents(spark, ["a b"]), model)
    assert collect_tuples(scored, "n_tokens", "n_known", "base_score") == [
        (3, 0, pytest.approx(0))
    ]


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, sample_folder
):
    tokenized_docs = list(map(tokens, read_document_texts(sample_folder)))
    held_out_mask = [
        zlib.crc32(str(n).encode()) % 5 == 1 for n in range(len(tokenized_docs))
    ]
    counts = Counter(
        token
        for doc, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in doc
    )
    total = counts.total()
    rows = language_model_scores(spark, sample_folder).orderBy("doc_id").collect()
    for row, doc, is_held_out in zip(rows, tokenized_docs, held_out_mask, strict=True):
        assert row[1:5] == (
            is_held_out,
            len(doc),
            sum(token in counts for token in doc),
            total,
        )
        expected_base_score = sum(
            log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in doc
        )
        assert row.base_score == pytest.approx(expected_base_score, rel=1e-10)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
