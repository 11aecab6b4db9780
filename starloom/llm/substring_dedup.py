"""Exact substring deduplication using a sparse suffix array.

A window is a substring of `length` bytes. Sorting one suffix per byte would shuffle about a hundred
times the corpus size, so only the suffixes at anchors are sorted. A window's anchor is the start of
its minimizer, the seed with the smallest hash. It depends only on the window's bytes, so equal
windows have their anchors at the same offset, and adjacent windows usually share an anchor.

1. Anchors are bucketed by seed. An anchor with a unique seed needs no sorting.
2. The remaining anchors are joined with their surrounding bytes. Each bucket sorts its suffixes,
   and the reversed text before them, with `deep_shallow_sort`. Two windows that start `r` bytes
   before their anchors are equal when their longest common prefix (LCP) is at least `r` bytes in
   the backward order and `length - r` bytes in the forward order.
3. The duplicate ranges are joined back to their documents and removed.

Hashes are used only for partitioning; matches are decided by comparing bytes. To limit skew, very
common passages (for example, one in a third of all documents) are deduplicated map-side before
each shuffle, and a hot seed that occurs in many different contexts is partitioned per window.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import tasks
from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    rebatch,
    mix64,
    make_structured_array,
    merge_intervals,
)
from starloom.llm.links import deduplicate_by_id
from starloom.llm.suffix_sort import deep_shallow_sort
from starloom.llm.tasks import Columns
from starloom.llm.texts import SPANS_SCHEMA, Spans, Texts, sliding_uint64, list_sizes
from starloom.session import materialize

BUCKET_SUFFIXES = 60_000

# Hot seeds are flagged in a hash table with this many slots to bound the broadcast size.
_HOT_SLOTS = 2**22
_SEGMENT_BYTES = 2**16
_SEEDS_PER_SUFFIX = 8

# An anchor covers the windows that start between `near` and `far` bytes before it.
_ANCHOR_DTYPE = np.dtype(
    [("at", "i8"), ("text", "i8"), ("seed", "u8"), ("near", "i2"), ("far", "i2")]
)
_SEED_DTYPE = np.dtype(
    [("doc_id", "i8"), ("weight", "i4"), ("place", "i4"), ("seed", "u8")]
)


def remove_repeats(
    docs: DataFrame, length: int = 100, bucket_suffixes: int = BUCKET_SUFFIXES
) -> DataFrame:
    """Remove every byte covered by a substring of `length` UTF-8 bytes that also occurs earlier.

    An earlier occurrence is in a document with a smaller `doc_id`, or at a smaller offset in the
    same document. Substrings never span documents and are matched against the original input.
    Adds these columns to `docs`:

    - `spans`, the maximal removed byte ranges, and `n_removed`, their total length;
    - `kept_bytes`, the exact remaining bytes, which may include partial characters;
    - `kept_text`, the remaining text without any partially removed characters.

    Null text is treated as empty. Rows are deduplicated by id, keeping the greatest text. Rows
    with a null id are excluded from matching and keep all their text. `bucket_suffixes` sets how
    many suffixes a task sorts at once and does not affect the result.
    """
    windows = _WindowConfig(length)
    docs = deduplicate_by_id(docs, "doc_id", "text")
    ranges_df = _find_repeated_ranges(
        docs.select("doc_id", "text"), windows, bucket_suffixes
    )
    spans_df = ranges_df.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")
    )
    return tasks.with_computed_columns(
        docs.drop("spans").join(spans_df, "doc_id", "left"),
        _remove_ranges,
        ["text", "spans"],
        f"spans {SPANS_SCHEMA}, n_removed long, kept_bytes binary, kept_text string",
    )


@dataclass(frozen=True)
class _WindowConfig:
    """The window length and the sizes derived from it."""

    length: int

    def __post_init__(self) -> None:
        if not 8 <= self.length <= 4096:
            raise ValueError("the length of a repeat must be from 8 to 4096 bytes")

    @property
    def seed_bytes(self) -> int:
        """Seed length: the largest power of two up to a third of the window, and at least 8."""
        return max(8, 2 ** (self.length // 3).bit_length() // 2)

    @property
    def reach(self) -> int:
        """Maximum offset of an anchor from the start of its window."""
        return self.length - self.seed_bytes

    @property
    def suffix(self) -> np.dtype:
        """Record dtype for an anchor and the bytes of its windows.

        `settled` is true if all of the record's windows are known duplicates.
        """
        return np.dtype(
            [
                ("route", "u8"),
                ("doc_id", "i8"),
                ("place", "i4"),
                ("near", "i4"),
                ("far", "i4"),
                ("settled", "?"),
                ("bytes", "u1", (self.reach + self.length,)),
            ]
        )


def _find_repeated_ranges(
    docs: DataFrame, windows: _WindowConfig, bucket_suffixes: int
) -> DataFrame:
    """Return (`doc_id`, `start`, `end`) rows that together cover all duplicate windows."""
    spark = tasks.configure_arrow_workers(docs.sparkSession)
    seeds_per_bucket = bucket_suffixes * _SEEDS_PER_SUFFIX

    def get_num_buckets(records: int, bucket_size: int) -> int:
        return max(4 * tasks.get_shuffle_partitions(spark), records // bucket_size)

    corpus_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    estimated_anchors = 2 * corpus_bytes // (windows.reach + 2)
    map_fn = partial(
        _emit_seeds,
        windows,
        get_num_buckets(estimated_anchors, seeds_per_bucket),
        seeds_per_bucket,
    )
    shared_seeds_df = materialize(
        tasks.reduce_packets(
            tasks.map_batches(docs.where("doc_id IS NOT NULL"), map_fn, tasks.PACKETS),
            _SEED_DTYPE,
            partial(_find_shared_seeds, bucket_suffixes),
            "doc_id long, place int, hot_slot int, hot_weight long",
        )
    )

    hot_slots = (
        shared_seeds_df.where("hot_weight > 0").select("hot_slot").distinct().toArrow()
    )
    hot_slots_bc = spark.sparkContext.broadcast(hot_slots["hot_slot"].to_numpy())
    estimated_suffixes = (
        shared_seeds_df.agg(F.sum(1 + F.col("hot_weight") * windows.reach)).first()[0]
        or 0
    )
    map_fn = partial(
        _emit_suffixes,
        windows,
        hot_slots_bc,
        get_num_buckets(estimated_suffixes, bucket_suffixes),
        bucket_suffixes,
    )
    positions_df = shared_seeds_df.groupBy("doc_id").agg(
        F.collect_list("place").alias("places")
    )
    # Use a left join to match the one in `remove_repeats`, so Spark shuffles the texts only once.
    return tasks.reduce_packets(
        tasks.map_batches(
            docs.join(positions_df, "doc_id", "left"), map_fn, tasks.PACKETS
        ),
        windows.suffix,
        partial(_find_bucket_ranges, windows),
        "doc_id long, start int, end int",
    )


def _iter_anchors(texts: Texts, windows: _WindowConfig) -> Iterator[np.ndarray]:
    """Yield the anchors of all windows, one buffer segment at a time."""
    position_mask = np.uint64(2 * _SEGMENT_BYTES - 1)
    for base in range(0, len(texts.data) - windows.length + 1, _SEGMENT_BYTES):
        segment = texts.data[base : base + _SEGMENT_BYTES + windows.length - 1]
        seeds = _seed_hashes(segment, windows.seed_bytes)
        minimizers = seeds & ~position_mask | np.arange(len(seeds), dtype=np.uint64)
        covered = 1
        while step := min(covered, windows.reach + 1 - covered):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered += step
        changes = np.flatnonzero(minimizers[1:] != minimizers[:-1])
        first = np.append(0, changes + 1)
        last = np.append(changes, len(minimizers) - 1)
        position = (minimizers[first] & position_mask).astype(np.int64) + base
        text_idx = texts.owners(position)
        far = position - np.maximum(first + base, texts.offsets[text_idx])
        near = position - np.minimum(
            last + base, texts.offsets[text_idx + 1] - windows.length
        )
        seed = mix64(seeds[position - base])
        anchors = make_structured_array(
            _ANCHOR_DTYPE,
            len(position),
            at=position,
            text=text_idx,
            seed=seed,
            near=near,
            far=far,
        )
        yield anchors.compress(near <= far)


def _seed_hashes(data: np.ndarray, seed_bytes: int) -> np.ndarray:
    """Hash the `seed_bytes` bytes at each position, doubling the hashed length at each step."""
    hashes = sliding_uint64(data)[:-8] * GOLDEN_GAMMA
    covered = 8
    while covered < seed_bytes:
        hashes = (hashes[:-covered] ^ hashes[:-covered] >> 29) + hashes[covered:]
        hashes *= GOLDEN_GAMMA
        covered *= 2
    return hashes


def _emit_seeds(
    windows: _WindowConfig,
    buckets: int,
    at_once: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Partition anchors by seed, with map-side pre-aggregation.

    For each seed in a batch, one representative anchor goes to the seed's bucket, weighted by the
    seed's count. The other anchors are already known to be shared, so they get weight 0 and are
    partitioned by document.
    """

    def iter_seed_records() -> Iterator[np.ndarray]:
        for batch in batches:
            texts = Texts.of(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            for anchors in _iter_anchors(texts, windows):
                position = anchors["at"] - texts.offsets[anchors["text"]]
                yield make_structured_array(
                    _SEED_DTYPE,
                    len(anchors),
                    doc_id=doc_ids[anchors["text"]],
                    place=position,
                    seed=anchors["seed"],
                )

    for records in rebatch(iter_seed_records(), at_once):
        seed_codes, unique_seeds = pd.factorize(records["seed"])
        representatives = np.empty(len(unique_seeds), np.int64)
        representatives[seed_codes] = np.arange(len(seed_codes))
        records["weight"][representatives] = np.bincount(seed_codes)
        partition_keys = np.where(
            records["weight"] > 0, records["seed"], _document_partition_keys(records)
        )
        # Keep only the lower 32 bits; the bucket id stands in for the upper half of the hash.
        records["seed"] &= np.uint64(2**32 - 1)
        yield tasks.pack_records(records, partition_keys, buckets)


def _find_shared_seeds(hot_from: int, records: np.ndarray) -> Columns:
    """The anchors of a bucket whose seed occurs more than once."""
    seed_codes, _ = pd.factorize(records["seed"])
    seed_counts = np.bincount(seed_codes, records["weight"])[seed_codes]
    is_shared = (seed_counts > 1) | (records["weight"] == 0)
    records = records.compress(is_shared)
    is_hot = seed_counts[is_shared] > hot_from
    return {
        "doc_id": records["doc_id"].copy(),
        "place": records["place"].copy(),
        "hot_slot": records["seed"] % _HOT_SLOTS * is_hot,
        "hot_weight": records["weight"] * is_hot,
    }


def _emit_suffixes(
    windows: _WindowConfig,
    hot: Broadcast,
    buckets: int,
    at_once: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Partition the suffixes at shared anchors into buckets, with map-side deduplication.

    Duplicate windows within a batch are emitted as `settled` ranges, which carry no text and can
    go to any bucket. Only suffixes with unresolved windows go to their seed's bucket.
    """
    is_hot_slot = np.zeros(_HOT_SLOTS, bool)
    is_hot_slot[hot.value] = True

    def deduplicate_batch(records: np.ndarray) -> Iterator[np.ndarray]:
        records, is_duplicate, is_first = _sort_and_flag_windows(windows, records)
        yield _merge_repeated_windows(windows, records, is_duplicate)
        is_hot = is_hot_slot[records["route"] % _HOT_SLOTS]
        yield records.compress(is_first.any(axis=0) & ~is_hot)
        for anchor_offset in np.flatnonzero(is_first[:, is_hot].any(axis=1)):
            yield _narrow_to_single_window(
                windows,
                records.compress(is_first[anchor_offset] & is_hot),
                anchor_offset,
            )

    suffix_batches = rebatch(
        (chunk for batch in batches for chunk in _iter_suffixes(batch, windows)),
        at_once,
    )
    for records in rebatch(
        chain.from_iterable(map(deduplicate_batch, suffix_batches)), at_once
    ):
        partition_keys, records["route"] = records["route"].copy(), 0
        yield tasks.pack_records(records, partition_keys, buckets)


def _iter_suffixes(
    batch: pa.RecordBatch, windows: _WindowConfig
) -> Iterator[np.ndarray]:
    """Yield suffix records for the anchor positions in a batch's `places` column."""
    batch = batch.filter(batch["places"].is_valid())
    texts = Texts.of(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    positions = batch["places"]
    is_shared = np.zeros(len(texts.data), bool)
    is_shared[
        np.repeat(texts.offsets[:-1], list_sizes(positions))
        + positions.flatten().to_numpy()
    ] = True
    context_offsets = np.arange(-windows.reach, windows.length, dtype=np.int16)
    contexts = sliding_window_view(
        np.pad(texts.data, (windows.reach, windows.length)), len(context_offsets)
    )
    for anchors in _iter_anchors(texts, windows):
        anchors = anchors.compress(is_shared[anchors["at"]])
        near, far = anchors["near"], anchors["far"]
        in_window = (context_offsets >= -far[:, None]) & (
            context_offsets < windows.length - near[:, None]
        )
        yield make_structured_array(
            windows.suffix,
            len(anchors),
            route=anchors["seed"],
            doc_id=doc_ids[anchors["text"]],
            place=anchors["at"] - texts.offsets[anchors["text"]],
            near=near,
            far=far,
            bytes=contexts[anchors["at"]] * in_window,
        )


def _narrow_to_single_window(
    windows: _WindowConfig, records: np.ndarray, anchor_offset: int
) -> np.ndarray:
    """Narrow each suffix to its window at `anchor_offset`, keyed by a hash of the whole window."""
    start = windows.reach - anchor_offset
    content = records["bytes"]
    content[:, :start] = content[:, start + windows.length :] = 0
    records["near"] = records["far"] = anchor_offset
    records["route"] = Texts(
        content.ravel(), np.arange(len(records) + 1) * content.shape[1]
    ).hashes()
    return records


def _sort_and_flag_windows(
    windows: _WindowConfig, records: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the suffixes in corpus order, with masks of duplicate and first-occurrence windows.

    Both masks are indexed by anchor offset, then by suffix.
    """
    records = records.take(np.lexsort((records["place"], records["doc_id"])))
    near = records["near"].copy()
    far = records["far"].copy()
    content = records["bytes"]
    forward_order, forward_lcp = deep_shallow_sort(content[:, windows.reach :])
    backward_order, backward_lcp = deep_shallow_sort(
        content[:, : windows.reach][:, ::-1]
    )
    forward_rank = np.argsort(forward_order)
    backward_rank = np.argsort(backward_order)
    is_duplicate, is_first = np.zeros((2, windows.reach + 1, len(records)), bool)
    for anchor_offset in range(windows.reach + 1):
        rows = np.flatnonzero((near <= anchor_offset) & (anchor_offset <= far))
        forward_group = np.cumsum(forward_lcp < windows.length - anchor_offset)[
            forward_rank[rows]
        ]
        backward_group = np.cumsum(backward_lcp < anchor_offset)[backward_rank[rows]]
        seen = pd.Index(
            forward_group * (len(records) + 1) + backward_group
        ).duplicated()
        is_duplicate[anchor_offset][rows], is_first[anchor_offset][rows] = seen, ~seen
    return records, is_duplicate, is_first


def _merge_repeated_windows(
    windows: _WindowConfig, records: np.ndarray, is_duplicate: np.ndarray
) -> np.ndarray:
    """Merge duplicate windows into one `settled` record per contiguous range of a document.

    `records` must be in corpus order. All windows of one suffix overlap at its anchor.
    """
    has_duplicate = is_duplicate.any(axis=0)
    is_duplicate = is_duplicate[:, has_duplicate]
    position = records["place"][has_duplicate]
    doc_ids, doc_idx = np.unique(records["doc_id"][has_duplicate], return_inverse=True)
    anchor = doc_idx << 32 | position
    first_start = anchor - windows.reach + is_duplicate[::-1].argmax(axis=0)
    starts, ends = merge_intervals(
        first_start, anchor - is_duplicate.argmax(axis=0) + windows.length
    )
    last_start = ends - windows.length
    merged_ranges = make_structured_array(
        windows.suffix,
        len(last_start),
        doc_id=doc_ids[last_start >> 32],
        place=last_start & 2**32 - 1,
        far=last_start - starts,
        settled=True,
    )
    merged_ranges["route"] = _document_partition_keys(merged_ranges)
    return merged_ranges


def _find_bucket_ranges(windows: _WindowConfig, records: np.ndarray) -> Columns:
    """Return the duplicate ranges in a bucket, including those already resolved map-side."""
    suffixes, is_duplicate, _ = _sort_and_flag_windows(
        windows, records.compress(~records["settled"])
    )
    ranges = np.append(
        records.compress(records["settled"]),
        _merge_repeated_windows(windows, suffixes, is_duplicate),
    )
    return {
        "doc_id": ranges["doc_id"].copy(),
        "start": ranges["place"] - ranges["far"],
        "end": ranges["place"] + windows.length,
    }


def _document_partition_keys(records: np.ndarray) -> np.ndarray:
    """Return partition keys that co-locate each 4 KiB block of a document and spread the blocks."""
    return mix64(mix64(records["doc_id"]) + (records["place"] >> 12).astype(np.uint64))


def _remove_ranges(column: pa.Array, ranges: pa.Array) -> Columns:
    texts = Texts.of(column)
    spans = Spans.of(texts, ranges)
    remaining = spans.remainder()
    return {
        "spans": spans.to_arrow(),
        "n_removed": texts.sizes - remaining.sizes,
        "kept_bytes": remaining.to_arrow(),
        "kept_text": spans.whole_characters().remainder().to_arrow(),
    }
