"""Tests that token counts match the tokenizers library."""

import json
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from starloom.llm.queries import WORD_TOKENIZER, token_counts, get_tokenizer_path
from starloom.llm.token_counts import TokenCounter, count_bpe_tokens, count_tokens
from tests.llm.corpus import column, documents, read_document_texts
from tests.support import create_df, collect_tuples

FRAGMENTS = [*" \n\t\r\xa0\u3000\x1c\x85\x00'.,-!<|>1É日😀Σİßǅ\u0301", " ", " "]
FRAGMENTS += ["'s", "'LL", "the", "A"]
FRAGMENTS += [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "ing",
    "ΟΔΟΣ",
    "2024",
]


def count_reference_tokens(tokenizer_name: str, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        for text in texts
    ]


def test_bpe_merges_lowest_rank_first_and_breaks_ties_leftmost():
    assert (
        count_bpe_tokens(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2})
        == 2
    )
    assert count_bpe_tokens(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert count_bpe_tokens(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_counts_match_reference_on_edge_case_texts(spark, name):
    rng = random.Random(7)
    texts = [None, "", " ", "a" * 50_000, "日本語" * 5000, "so long " * 100_000]
    texts += [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))) for _ in range(4000)
    ]
    counts_df = count_tokens(documents(spark, texts), get_tokenizer_path(name))
    assert column(counts_df, "n_tokens") == count_reference_tokens(name, texts)


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark):
    rows = [(None, "é a", "old", 1), (None, "é a", "old", 1), (1, None, "old", 2)]
    docs = create_df(
        spark, "doc_id long, text string, n_tokens string, computed int", rows
    )
    tokenizer_path = get_tokenizer_path(WORD_TOKENIZER)
    actual = collect_tuples(
        count_tokens(docs, tokenizer_path), "computed", "n_bytes", "n_tokens"
    )
    assert actual == [(1, 4, 2), (1, 4, 2), (2, 0, 0)]
    assert collect_tuples(count_tokens(documents(spark, []), tokenizer_path)) == []


def test_rejects_unsupported_tokenizer():
    config = json.loads(
        Path(get_tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="byte-level"):
        TokenCounter(json.dumps(config | {"pre_tokenizer": {"type": "Whitespace"}}))


def test_query_matches_reference_tokenizer(spark, sample_folder):
    texts = read_document_texts(sample_folder)
    counts = count_reference_tokens(WORD_TOKENIZER, texts)
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in enumerate(counts)
    ]
    assert collect_tuples(token_counts(spark, sample_folder)) == expected
