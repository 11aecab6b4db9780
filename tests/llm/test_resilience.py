"""Tests that operators return the same results after task retries and tolerate invalid UTF-8."""

import random

import pytest
from pyspark import TaskContext

from starloom.llm import tasks
from starloom.llm.__main__ import main
from starloom.llm.class_lm import score_texts, train_class_model
from starloom.llm.decontamination import find_contamination
from starloom.llm.jaccard_join import jaccard_groups
from starloom.llm.queries import PIECE_MODEL, WORD_TOKENIZER, get_tokenizer_path
from starloom.llm.sentence_pieces import decode_pieces, encode_pieces
from starloom.llm.substring_dedup import remove_repeats
from starloom.llm.token_counts import count_tokens
from tests.llm.corpus import column, documents, replace_random_words, generate_text
from tests.support import create_df, collect_tuples


def known_tokens(docs):
    return score_texts(docs, train_class_model(docs, 4, 8)).selectExpr(
        "n_known", "round(score, 6)"
    )


@pytest.mark.parametrize("operator", [jaccard_groups, remove_repeats, known_tokens])
def test_results_are_unchanged_after_task_retries(spark, monkeypatch, operator):
    rng = random.Random(18)
    texts = [generate_text(rng, 150) for _ in range(20)]
    docs = documents(
        spark, texts + [replace_random_words(rng, text, 1) for text in texts]
    )
    expected = collect_tuples(operator(docs))
    original_map_batches = tasks.map_batches

    def flaky_map_batches(df, function, schema):
        def fail_first_attempt(batches):
            for columns in function(batches):
                yield columns
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("the executor is lost")

        return original_map_batches(df, fail_first_attempt, schema)

    monkeypatch.setattr(tasks, "map_batches", flaky_map_batches)
    assert collect_tuples(operator(docs)) == expected


def test_results_are_unchanged_with_more_partitions_than_cores(
    spark, settings, like_a_cluster
):
    rng = random.Random(21)
    texts = [generate_text(rng, 150) for _ in range(20)]
    docs = documents(
        spark, texts + [replace_random_words(rng, text, 1) for text in texts]
    )
    settings(
        {"spark.sql.shuffle.partitions": str(2 * spark.sparkContext.defaultParallelism)}
    )
    actual = collect_tuples(jaccard_groups(docs), "doc_id", "component_id", "n_links")
    assert actual == [(doc_id, doc_id % 20, 1) for doc_id in range(40)]


def test_handles_invalid_utf8(spark):
    # The last byte is deliberately invalid UTF-8.
    docs = documents(spark, ["one two "]).selectExpr(
        "doc_id", "text || string(x'ff') AS text"
    )
    benchmark_df = create_df(spark, "item_id int, text string", [(1, "one")])
    model_path = get_tokenizer_path(PIECE_MODEL)
    assert column(
        count_tokens(docs, get_tokenizer_path(WORD_TOKENIZER)), "n_bytes"
    ) == [9]
    encoded_df = encode_pieces(docs, model_path)
    assert column(decode_pieces(encoded_df, model_path), "decoded") == ["one two �"]
    assert column(remove_repeats(docs), "kept_bytes") == [b"one two \xff"]
    assert column(find_contamination(docs, benchmark_df), "n_hit") == [1]
    assert collect_tuples(known_tokens(docs), "n_known") == [(4,)]


def test_cli_writes_query_result(spark, tmp_path):
    documents(spark, ["a b"]).write.parquet(str(tmp_path / "documents.parquet"))
    main(["token_counts", str(tmp_path), str(tmp_path / "out")], spark)
    assert collect_tuples(spark.read.parquet(str(tmp_path / "out"))) == [
        (0, 3, 2, False)
    ]
