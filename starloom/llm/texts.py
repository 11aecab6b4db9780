"""Vectorised word and span operations on a batch of texts stored in one contiguous byte buffer."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from starloom.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    sizes_to_offsets,
    segment_indices,
    merge_intervals,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII bytes.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_SCHEMA = "array<struct<start: long, end: long>>"

_LOWER_CASE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Texts:
    """Concatenated byte strings, where string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Self:
        """Create a view of an Arrow string column, treating nulls as empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string that contains each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each string."""
        sizes = self.sizes
        block_counts = np.maximum((sizes + 7) >> 3, 1)
        text_ids, block_indices = segment_indices(block_counts)
        remaining_bytes = sizes[text_ids] - 8 * block_indices
        blocks = sliding_uint64(self.data)[self.offsets[text_ids] + 8 * block_indices]
        blocks &= _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        blocks += remaining_bytes.astype(np.uint64) * GOLDEN_GAMMA
        prefix_sums = np.cumsum(mix64(blocks))[np.cumsum(block_counts) - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))


@dataclass(frozen=True)
class Words:
    """ASCII-lowercased words of a batch of texts; text `i` has words `offsets[i]:offsets[i + 1]`."""

    spellings: Texts
    positions: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, separators: bytes) -> Self:
        raw = texts.data.tobytes()
        is_word_byte = np.frombuffer(
            raw.translate(bytes(b not in separators for b in range(256))), bool
        )
        is_continuation = np.zeros(len(raw) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        word_bytes = np.frombuffer(raw.translate(_LOWER_CASE, separators), np.uint8)
        spellings = Texts(word_bytes, sizes_to_offsets(ends - starts))
        return cls(spellings, starts, np.searchsorted(starts, texts.offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


@dataclass(frozen=True)
class Spans:
    """Sorted, disjoint byte ranges in the buffer of `texts`, each within a single text."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def merging(cls, texts: Texts, starts: np.ndarray, ends: np.ndarray) -> Self:
        """Merge non-empty ranges that overlap or are adjacent within the same text."""
        # Leave a one-byte gap after each text so that ranges never merge across text boundaries.
        shifts = texts.owners(starts)
        starts, ends = merge_intervals(starts + shifts, ends + shifts)
        shifts = (
            np.searchsorted(texts.offsets + np.arange(len(texts) + 1), starts, "right")
            - 1
        )
        return cls(texts, starts - shifts, ends - shifts)

    @classmethod
    def of(cls, texts: Texts, span_lists: pa.Array) -> Self:
        """Read a `SPANS_SCHEMA` column, whose offsets are relative to the start of each text."""
        ranges = span_lists.flatten()
        base_offsets = np.repeat(texts.offsets[:-1], list_sizes(span_lists))
        starts, ends = (
            ranges.field(name).to_numpy() + base_offsets for name in ("start", "end")
        )
        return cls.merging(texts, starts, ends)

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow column of type `SPANS_SCHEMA`."""
        base_offsets = self.texts.offsets[self.texts.owners(self.starts)]
        ranges = pa.StructArray.from_arrays(
            [self.starts - base_offsets, self.ends - base_offsets], ["start", "end"]
        )
        return list_array(np.searchsorted(self.starts, self.texts.offsets), ranges)

    def whole_characters(self) -> Self:
        """Expand the ranges to UTF-8 character boundaries."""
        data = np.append(self.texts.data, np.uint8(0))
        starts, ends = self.starts, self.ends
        for _ in range(3):
            starts = starts - (data[starts] >> 6 == 2)
            ends = ends + (data[ends] >> 6 == 2)
        return self.merging(self.texts, starts, ends)

    def remainder(self) -> Texts:
        """Return the texts with these ranges removed."""
        data = self.texts.data
        offsets = self.texts.offsets
        boundaries = np.column_stack([self.starts, self.ends]).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        removed_bytes = sizes_to_offsets(self.ends - self.starts)[
            np.searchsorted(self.starts, offsets)
        ]
        return Texts(data[keep_mask], offsets - removed_bytes)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the zero-padded little-endian uint64 at every byte offset, including `len(data)`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` elements, indexed by the window's start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow list array whose row `i` is `values[offsets[i]:offsets[i + 1]]`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_sizes(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return lists.value_lengths().fill_null(0).to_numpy()
