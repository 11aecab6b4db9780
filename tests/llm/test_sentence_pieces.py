"""Tests that encoding matches SentencePiece without dropout, varies with it, and round-trips."""

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from starloom.llm import merge_agenda
from starloom.llm.queries import PIECE_MODEL, piece_encodings, get_tokenizer_path
from starloom.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from tests.llm.corpus import column, documents, generate_text, read_document_texts
from tests.support import create_df, collect_tuples

FRAGMENTS = [*" \n\t\xa0\x00.1É日😀🦜\u0301\ufffd", " ", "    "]
FRAGMENTS += ["the", "inter", "nation", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def model() -> str:
    return get_tokenizer_path(PIECE_MODEL)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(8)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(2000)
    ]
    return [
        "",
        " ",
        " " * 700,
        "a" * 30_000,
        "thethe" * 43,
        generate_text(rng, 60_000),
        "",
        *fuzzed_texts,
    ]


def test_ids_match_sentencepiece_without_dropout(spark, model, texts):
    encoded_df = encode_pieces(documents(spark, texts), model, dropout=0)
    assert column(encoded_df, "ids") == SentencePieceProcessor(model).encode(
        texts, num_threads=1
    )


@pytest.mark.parametrize("dropout", [0.3, 1])
def test_encode_decode_round_trip(spark, model, texts, dropout):
    texts = [*texts, None, "▁ a▁b ▁"]
    decoded_df = decode_pieces(
        encode_pieces(documents(spark, texts), model, dropout), model
    )
    assert column(decoded_df, "decoded") == texts


def test_segmentation_is_determined_by_seed_and_doc_id(spark, model):
    docs = documents(spark, [generate_text(random.Random(9), 200)] * 8)
    baseline_ids = column(encode_pieces(docs, model, seed=1), "ids")
    assert baseline_ids == column(
        encode_pieces(docs.repartition(5), model, seed=1), "ids"
    )
    assert (
        len(
            set(
                map(
                    tuple,
                    baseline_ids + column(encode_pieces(docs, model, seed=2), "ids"),
                )
            )
        )
        == 16
    )


def test_merges_are_skipped_at_dropout_rate(model):
    ids = PieceModel(model).encode([" ".join(["a"] * 40_000)], np.array([5]), 0.25)
    assert len(ids[0]) / 40_000 == pytest.approx(1.25, abs=0.01)


@pytest.mark.parametrize(
    ("setting", "value"), [("_SHORT_RUNS", (1,)), ("_SYMBOLS_AT_ONCE", 500)]
)
def test_encoding_is_unchanged_with_heap_merging_or_small_chunks(
    model, texts, monkeypatch, setting, value
):
    piece_model, texts = PieceModel(model), [text[:2000] for text in texts]
    expected = piece_model.encode(texts, np.arange(len(texts)), 0.3)
    monkeypatch.setattr(merge_agenda, setting, value)
    assert piece_model.encode(texts, np.arange(len(texts)), 0.3) == expected


def test_decodes_edge_case_token_ids(spark, model):
    encoded_df = create_df(
        spark,
        "doc_id long, ids array<int>",
        enumerate([None, [], [1, 2], [None, 10**6]]),
    )
    assert column(decode_pieces(encoded_df, model), "decoded") == [
        None,
        "",
        "",
        "\ufffd\ufffd",
    ]


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark, model):
    rows = [(None, generate_text(random.Random(10), 50), "old")] * 2
    docs = create_df(spark, "doc_id long, text string, ids string", rows)
    first_ids, second_ids = column(encode_pieces(docs, model), "ids")
    assert first_ids == second_ids and len(first_ids) > 50
    assert (
        collect_tuples(decode_pieces(encode_pieces(documents(spark, []), model), model))
        == []
    )


def test_sentencepiece_decodes_query_output(spark, model, sample_folder):
    _, ids, counts, round_trips = zip(
        *collect_tuples(piece_encodings(spark, sample_folder))
    )
    assert SentencePieceProcessor(model).decode(list(ids)) == read_document_texts(
        sample_folder
    )
    assert counts == tuple(map(len, ids)) and all(round_trips)
