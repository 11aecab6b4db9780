"""NumPy idioms that the corpus operators use inside their tasks."""

from collections.abc import Iterable, Iterator

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into 64-bit hashes, one to one."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these sizes begin, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each element of consecutive pieces of these sizes: its piece, and its place in it."""
    piece = np.repeat(np.arange(len(sizes)), sizes)
    return piece, np.arange(len(piece)) - sizes_to_offsets(sizes)[piece]


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Where each run of equal rows begins, followed by the number of rows."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(begins)


def make_structured_array(
    dtype: np.dtype, size: int, /, **fields: np.ndarray | int
) -> np.ndarray:
    """A structured array with these fields filled in and zeros in the others."""
    records = np.zeros(size, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def rebatch(parts: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Concatenate a stream of arrays into non-empty ones of about `size` elements."""
    waiting: list[np.ndarray] = []
    count = 0
    for part in parts:
        waiting.append(part)
        count += len(part)
        if count >= size:
            whole = np.concatenate(waiting)
            waiting = []
            count = 0
            yield whole
    if count:
        yield np.concatenate(waiting)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; for many integers this is much quicker than `np.unique`."""
    values = np.sort(values)
    return values[run_offsets(values)[:-1]]


def merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Join the ranges that overlap or touch; return the starts and ends in order."""
    order = np.argsort(starts)
    starts = starts[order]
    ends = np.maximum.accumulate(ends[order])
    apart = np.ones(len(starts) + 1, bool)
    apart[1:-1] = starts[1:] > ends[:-1]
    return starts[apart[:-1]], ends[apart[1:]]
