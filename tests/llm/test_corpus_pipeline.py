"""Tests that each corpus pipeline stage is applied and clean documents pass through unchanged."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from starloom.llm.queries import PIECE_MODEL, read_table, get_tokenizer_path
from tests.llm.corpus import replace_random_words, generate_text
from tests.support import create_df, collect_tuples

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans int, row int"


def write_corpus(spark, folder, texts, labels=(), benchmark_items=()) -> str:
    docs = [
        (doc_id, text, None, "web", len(text or ""), 1, 2) for doc_id, text in texts
    ]
    tables = {
        "documents": create_df(spark, DOCS_SCHEMA, docs),
        "labels": create_df(spark, "doc_id long, quality int, toxic int", labels),
        "benchmark": create_df(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_removes_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    rng = random.Random(17)
    clean = {n: generate_text(rng, rng.randint(120, 250)) for n in range(60)}
    # The spam, toxic text and benchmark item are synthetic test data.
    spam = {n: "WIN!! $$$ " * n for n in range(100, 130)}
    toxic = {
        n: f"{generate_text(rng, rng.randint(120, 250))} dolt oaf lout"
        for n in range(200, 230)
    }
    benchmark_item = generate_text(rng, 12)
    unique_text = generate_text(rng, 120) + "."
    injected = {
        300: clean[1],
        301: replace_random_words(rng, clean[2], 1),
        302: unique_text + clean[3][:400],
    }
    injected |= {303: f"{generate_text(rng, 130)} {benchmark_item}", 304: None, 305: ""}
    labels = [
        (n, int(n not in spam), int(n in toxic)) for n in clean | spam | toxic if n % 10
    ]
    texts = [
        *(clean | spam | toxic | injected).items(),
        (5, clean[5]),
        (None, generate_text(rng, 150)),
    ]
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, texts, labels, [(1, benchmark_item)])
    )
    expected = [
        (n, text, len(text), 1, 2) for n, text in (clean | {302: unique_text}).items()
    ]
    assert (
        collect_tuples(result, "doc_id", "text", "n_chars", "spans", "row") == expected
    )
    decoder = SentencePieceProcessor(get_tokenizer_path(PIECE_MODEL))
    assert all(
        decoder.decode(ids) == text
        for text, ids in collect_tuples(result, "text", "ids")
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]))
def test_stage_preserves_schema_and_handles_edge_cases(spark, tmp_path, stage):
    texts = [(1, None), (2, ""), (3, "same words"), (3, "same words"), (None, "no id")]
    folder = write_corpus(spark, tmp_path, texts)
    docs = read_table(spark, folder, "documents")
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, folder)
    assert result.dtypes == docs.dtypes
    assert (
        set(collect_tuples(docs.filter("doc_id = 3")))
        <= set(collect_tuples(result))
        <= set(collect_tuples(docs))
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        collect_tuples(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])))
        == []
    )
