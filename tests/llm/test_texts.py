"""Tests that the text buffer helpers match plain string operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.llm import tasks
from starloom.llm.texts import NOT_ALPHANUMERIC, WHITE_SPACE, Spans, Texts, Words
from tests.support import create_df, collect_tuples

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aB1 \t\n\x00-_éÉ日", max_size=30), max_size=6
)


@given(TEXTS_STRATEGY, st.sampled_from([WHITE_SPACE, NOT_ALPHANUMERIC]))
@settings(deadline=None, database=None)
def test_tokenization_matches_regex_and_hashes_are_consistent(texts, separators):
    pattern = b"[^" + re.escape(separators) + b"]+"
    expected = [re.findall(pattern, (text or "").encode().lower()) for text in texts]
    words = Words.of(
        Texts.of(pa.array(["before", *texts], pa.string())[1:]), separators
    )
    tokens = words.spellings.to_arrow().to_pylist()
    hashes = words.spellings.hashes()
    assert tokens == sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_spans_merge_within_but_not_across_texts():
    texts = Texts.of(pa.array(["abcdef", None, "ghijké"]))
    spans = Spans.merging(texts, np.array([6, 4, 1, 2, 12]), np.array([8, 6, 3, 4, 13]))
    assert [len(ranges) for ranges in spans.to_arrow()] == [1, 0, 2]
    assert spans.remainder().to_arrow().to_pylist() == [b"a", b"", b"ijk\xc3"]
    assert spans.whole_characters().remainder().to_arrow().to_pylist() == [
        b"a",
        b"",
        b"ijk",
    ]


def test_map_groups_does_not_split_groups_across_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = create_df(spark, "key long", [(key,) for key in range(30) for _ in range(key)])

    def compute_group_sizes(batch, offsets):
        yield {"key": batch["key"].take(offsets[:-1]), "size": np.diff(offsets)}

    group_sizes_df = tasks.map_groups(
        df, ["key"], [], compute_group_sizes, "key long, size long"
    )
    assert collect_tuples(group_sizes_df) == [(key, key) for key in range(1, 30)]
