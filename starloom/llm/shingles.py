"""Word shingling and prefix filtering for set similarity joins.

When shingles are globally ordered with the frequent ones last, any two similar sets share a
shingle in their prefixes; see Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Sets of similar size that share a prefix shingle form a candidate group, called
a neighbourhood.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import tasks
from starloom.llm.arrays import rebatch, mix64, make_structured_array, segment_indices
from starloom.llm.signature_tree import signature
from starloom.llm.tasks import Columns
from starloom.llm.texts import WHITE_SPACE, Texts, Words, window_hashes

_BUCKET_ENTRIES = 500_000

# Log frequencies of shingles are stored in a fixed-size hash table to bound the broadcast size.
_SLOT_BITS = 22

# The low bits of a neighbourhood id hold its scale: a pair's smaller set has <= 2**scale shingles.
SCALES = 64
_MIN_SCALE = 5
BITS_PER_SHINGLE = 2

_ENTRY_DTYPE = np.dtype(
    [("node", "i8"), ("size", "i4"), ("hot", "?"), ("leads", "?"), ("key", "u8")]
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle width in words and Jaccard threshold used to compare texts."""

    words: int
    threshold: Fraction

    def sets(self, column: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct shingle hashes of each text."""
        for chunk in tasks.iter_slices(column):
            words = Words.of(Texts.of(column[chunk]), WHITE_SPACE)
            word_hashes = words.spellings.hashes()
            shingles = window_hashes(word_hashes, self.words)
            for start, stop in pairwise(words.offsets.tolist()):
                if stop - start < self.words:
                    yield window_hashes(word_hashes[start:stop], max(stop - start, 1))
                else:
                    hashes = np.sort(shingles[start : stop - self.words + 1])
                    yield np.concatenate(
                        [hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]]
                    )

    def least_overlap(self, size: np.ndarray | int) -> np.ndarray | int:
        """Return the minimum overlap with any similar set, which is also its minimum size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-size * numerator // denominator)

    def least_overlap_with_larger(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap with a similar set of equal or greater size."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return -(-size * 2 * numerator // (numerator + denominator))


def estimate_frequency_levels(docs: DataFrame, measure: SimilarityConfig) -> Broadcast:
    """Broadcast the log frequency of each hash slot, estimated from repeats within batches.

    The shingle order does not affect which pairs match, but ordering by frequency keeps
    boilerplate out of the prefixes.
    """

    def count_repeated_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shingle_sets = (
            hashes for batch in batches for hashes in measure.sets(batch["text"])
        )
        for shingles in rebatch(shingle_sets, 4 * _BUCKET_ENTRIES):
            shingles.sort()
            frequent_shingles = shingles[2:][shingles[2:] == shingles[:-2]]
            slot, count = np.unique(_slots(frequent_shingles), return_counts=True)
            yield {"slot": slot, "count": count}

    counts_df = tasks.map_batches(
        docs.select("text"), count_repeated_shingles, "slot int, count long"
    )
    level = F.least(F.floor(F.log2(F.sum("count"))) + 1, F.lit(63)).cast("byte")
    slot_levels = counts_df.groupBy("slot").agg(level.alias("level")).toArrow()
    levels = np.zeros(2**_SLOT_BITS, np.uint8)
    levels[slot_levels["slot"].to_numpy()] = slot_levels["level"].to_numpy()
    return docs.sparkSession.sparkContext.broadcast(levels)


def _slots(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> 64 - _SLOT_BITS).view(np.int64)


def _size_scales(sizes: np.ndarray) -> np.ndarray:
    return np.maximum(np.frexp(sizes - 1)[1], _MIN_SCALE)


def describe_sets(
    measure: SimilarityConfig, levels: Broadcast, column: pa.Array
) -> Columns:
    """Compute the size, digest, bitmap signature and prefix of each text's shingle set.

    The top six bits of each prefix shingle hold its frequency level.
    """
    shingle_sets = list(measure.sets(column))
    sizes = np.array([len(hashes) for hashes in shingle_sets], np.int64)
    bits = BITS_PER_SHINGLE << _size_scales(sizes).astype(np.int64)

    def compute_prefix(hashes: np.ndarray) -> bytes:
        ranked = np.sort(
            levels.value[_slots(hashes)].astype(np.uint64) << 58 | hashes >> 6
        )
        return ranked[: len(hashes) - measure.least_overlap(len(hashes)) + 1].tobytes()

    return {
        "size": sizes,
        "digest": [xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets],
        "signature": list(map(signature, shingle_sets, bits.tolist())),
        "prefix": list(map(compute_prefix, shingle_sets)),
    }


def build_neighbourhoods(
    nodes: DataFrame, measure: SimilarityConfig, num_entries: int, hot_threshold: int
) -> DataFrame:
    """Return (`neighbourhood`, `node`) rows such that any two similar nodes share a neighbourhood.

    A shingle counted at least `hot_threshold` times is a hot key, too frequent for a single bucket.
    """
    buckets = max(
        4 * tasks.get_shuffle_partitions(nodes.sparkSession),
        num_entries // _BUCKET_ENTRIES,
    )
    map_fn = partial(_emit_prefix_entries, measure, buckets, hot_threshold.bit_length())
    packets_df = tasks.map_batches(
        nodes.select("node", "size", "prefix"), map_fn, tasks.PACKETS
    )
    reduce_fn = partial(_group_shared_prefixes, measure)
    return tasks.reduce_packets(
        packets_df, _ENTRY_DTYPE, reduce_fn, "neighbourhood long, node long"
    ).distinct()


def _emit_prefix_entries(
    measure: SimilarityConfig,
    buckets: int,
    hot_level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Emit an entry per prefix shingle of a set and per scale that a smaller match can have."""
    for batch in (
        b[chunk] for b in batches for chunk in tasks.iter_slices(b["prefix"], 2**21)
    ):
        prefixes = Texts.of(batch["prefix"])
        sizes = batch["size"].to_numpy()
        max_scale = _size_scales(sizes)
        row, scale_offset = segment_indices(
            max_scale - _size_scales(measure.least_overlap(sizes)) + 1
        )
        row_scale_idx, position = segment_indices(prefixes.sizes[row] // 8)
        scale = (max_scale[row] - scale_offset)[row_scale_idx].astype(np.uint64)
        row = row[row_scale_idx]
        shingle = prefixes.data.view(np.uint64)[prefixes.offsets[row] // 8 + position]
        key = mix64(shingle) // SCALES * SCALES + scale
        node = batch["node"].to_numpy()[row]
        is_hot = shingle >> 58 >= hot_level
        in_index_prefix = (
            position <= (sizes - measure.least_overlap_with_larger(sizes))[row]
        )
        in_index_prefix &= scale == max_scale[row]
        records = make_structured_array(
            _ENTRY_DTYPE,
            len(row),
            node=node,
            size=sizes[row],
            hot=is_hot,
            leads=in_index_prefix,
            key=key,
        )
        yield tasks.pack_records(records, np.where(is_hot, mix64(node), key), buckets)


def _group_shared_prefixes(measure: SimilarityConfig, records: np.ndarray) -> Columns:
    """Drop a bucket's entries that cannot match, and assign neighbourhood ids to the rest.

    The first shingle that a similar pair shares is in the smaller set's indexing prefix (`leads`).
    A neighbourhood id is a hash of its members, so multiple shingles shared by the same sets
    produce only one neighbourhood. Entries for hot shingles are spread across all buckets and pass
    through unfiltered.
    """
    hot_records = records.compress(records["hot"])
    records = records.compress(~records["hot"])
    records = records.take(np.lexsort((records["size"], records["key"])))
    key = records["key"]
    size = records["size"].astype(np.int64)
    continues_group = np.zeros(len(records) + 1, bool)
    continues_group[1:-1] = (key[1:] == key[:-1]) & (
        size[:-1] >= measure.least_overlap(size[1:])
    )
    offsets = np.flatnonzero(~continues_group)
    starts, counts = offsets[:-1], np.diff(offsets)
    members_hash = np.add.reduceat(mix64(records["node"]), starts)
    neighbourhood_ids = np.repeat(
        members_hash // SCALES * SCALES + key[starts] % SCALES, counts
    )
    keep = np.repeat(
        (counts > 1) & np.logical_or.reduceat(records["leads"], starts), counts
    )
    return {
        "neighbourhood": np.concatenate(
            [neighbourhood_ids[keep], hot_records["key"]]
        ).view(np.int64),
        "node": np.concatenate([records["node"][keep], hot_records["node"]]),
    }
