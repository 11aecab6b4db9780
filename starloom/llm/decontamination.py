"""Detect and remove benchmark passages in training documents.

The benchmark's word n-grams are hashed into a broadcast index, so the corpus is scanned once and
never shuffled. Every hash match is verified word by word to rule out collisions. A benchmark too
large for a single broadcast is split into shards, with one pass over the corpus per shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import segment_indices
from starloom.llm.tasks import Columns, with_computed_columns
from starloom.llm.texts import (
    NOT_ALPHANUMERIC,
    SPANS_SCHEMA,
    Spans,
    Texts,
    Words,
    window_hashes,
)
from starloom.session import materialize

BROADCAST_BYTES = 16 * 2**20

_FOUND = f"n_words long, n_hit long, items array<string>, spans {SPANS_SCHEMA}, clean_text string"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words of each `text` covered by a `window`-word n-gram from a benchmark item.

    `benchmark` has `item_id` and `text`. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item shorter than `window` is a single n-gram. Adds columns:

    - `n_words` and `n_hit`, the total and flagged word counts;
    - `items`, the distinct ids of the matched items, as sorted strings;
    - `spans`, the UTF-8 byte ranges of the matches, and `clean_text`, the text without them.

    A null text has no words and stays null. Rows are processed independently, including duplicates.
    An item with no words matches nothing; one with a null id flags words but is left out of
    `items`. About `broadcast_bytes` of benchmark text are broadcast at a time, which does not
    affect the result.
    """
    if window < 1:
        raise ValueError("a window needs a word or more")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_shards = (
        items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // broadcast_bytes + 1
    rows = docs.withColumns(
        {
            "spans": F.lit(None).cast(SPANS_SCHEMA),
            "items": F.lit(None).cast("array<string>"),
        }
    )
    for shard in range(n_shards):
        shard_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_shards)) == shard
        )
        index = docs.sparkSession.sparkContext.broadcast(
            _NgramIndex(shard_items.toArrow(), window)
        )
        rows = with_computed_columns(
            rows, partial(_scan, index), ["text", "spans", "items"], _FOUND
        )
        if shard < n_shards - 1:
            rows = materialize(rows)
            index.unpersist()
    return rows.withColumn("clean_text", F.expr("IF(n_hit > 0, clean_text, text)"))


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, max_hit_share: float = 0.0
) -> DataFrame:
    """Drop documents with over `max_hit_share` of their words flagged; strip matches from the rest.

    A value of 0 only drops whole documents, and 1 only removes spans. The result has the same
    columns as `docs`.
    """
    packed = docs.select(F.struct("*").alias("row"), "text")
    annotated = find_contamination(packed, benchmark, window)
    retained = annotated.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    cleaned = F.col("row").withField("text", F.col("clean_text"))
    return retained.select(cleaned.alias("row")).select("row.*")


class _NgramIndex:
    """An index of benchmark n-grams sorted by hash, with an occupancy table as a prefilter."""

    def __init__(self, items: pa.Table, window: int):
        self.ids = items["item_id"].to_pylist()
        words = Words.of(Texts.of(items["text"].combine_chunks()), NOT_ALPHANUMERIC)
        self.spellings = words.spellings
        self.item_widths = np.minimum(words.counts, window)
        self.widths = sorted(set(self.item_widths.tolist()) - {0})
        item_indices, positions = segment_indices(
            (words.counts - self.item_widths + 1) * (words.counts > 0)
        )
        starts = words.offsets[item_indices] + positions
        word_hashes = words.spellings.hashes()
        hashes = np.zeros(len(starts), np.uint64)
        for width in self.widths:
            has_width = self.item_widths[item_indices] == width
            hashes[has_width] = window_hashes(word_hashes, width)[starts[has_width]]
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.items = item_indices[order].astype(np.int32)
        self.firsts = starts[order].astype(np.int32)
        self.shift = 64 - max(20, (8 * len(hashes)).bit_length())
        self.occupied = np.zeros(2 ** (64 - self.shift), bool)
        self.occupied[hashes >> self.shift] = True

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, frozenset]]:
        """Yield (text index, first word index, last word index, item ids) per verified match."""
        word_hashes = words.spellings.hashes()
        verified: dict[tuple, frozenset] = {}
        for width in self.widths:
            hashes = window_hashes(word_hashes, width)
            starts = np.flatnonzero(
                self.occupied[(hashes >> self.shift).view(np.int64)]
            )
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            is_candidate = (low < high) & (starts + width <= words.offsets[rows + 1])
            for row, start, *bounds in np.column_stack([rows, starts, low, high])[
                is_candidate
            ].tolist():
                ngram = _ngram_key(words.spellings, start, width)
                if ngram not in verified:
                    verified[ngram] = self._items_with(ngram, slice(*bounds))
                if verified[ngram]:
                    yield row, start, start + width - 1, verified[ngram]

    def _items_with(self, ngram: tuple, entries: slice) -> frozenset:
        return frozenset(
            self.ids[item]
            for item, start in zip(self.items[entries], self.firsts[entries])
            if _ngram_key(self.spellings, start, self.item_widths[item]) == ngram
        )


def _ngram_key(spellings: Texts, start: int, width: int) -> tuple[bytes, bytes]:
    """Return an exact-match key for an n-gram: its concatenated bytes and word boundaries."""
    bounds = spellings.offsets[start : start + width + 1]
    return (
        spellings.data[bounds[0] : bounds[-1]].tobytes(),
        (bounds - bounds[0]).tobytes(),
    )


def _scan(
    index: Broadcast, column: pa.Array, earlier: pa.Array, listed: pa.Array
) -> Columns:
    """Merge one benchmark shard's matches with the spans and item ids from previous shards."""
    texts = Texts.of(column)
    words = Words.of(texts, NOT_ALPHANUMERIC)
    item_ids = [set(ids or ()) for ids in listed.to_pylist()]
    first_words, last_words = [], []
    for row, first, last, ids in index.value.occurrences(words):
        item_ids[row] |= ids
        first_words.append(first)
        last_words.append(last)
    previous_spans = Spans.of(texts, earlier)
    starts = np.append(previous_spans.starts, words.positions[first_words])
    ends = np.append(
        previous_spans.ends,
        words.positions[last_words] + words.spellings.sizes[last_words],
    )
    spans = Spans.merging(texts, starts, ends)
    words_per_span = np.diff(
        np.searchsorted(words.positions, [spans.starts, spans.ends]), axis=0
    )[0]
    n_hit = np.bincount(texts.owners(spans.starts), words_per_span, len(texts)).astype(
        np.int64
    )
    contaminated_rows = pa.array(np.arange(len(texts)), mask=n_hit == 0)
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "items": [sorted(ids - {None}) for ids in item_ids],
        "spans": spans.to_arrow(),
        "clean_text": spans.remainder().to_arrow().take(contaminated_rows),
    }
