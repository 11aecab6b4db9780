"""Vectorized byte-pair encoding (BPE) merges with dropout over a batch of texts.

See Provilkov et al., "BPE-Dropout: Simple and Effective Subword Regularization" (2020). Each run of
characters has a priority queue (agenda) of the adjacent pairs that form a piece. The best-ranked
pair is popped, leftmost on ties, and is either merged or skipped based on a keyed hash. A run ends
between two characters that are not adjacent in any piece, so runs are independent and can be
processed in parallel.
"""

from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np

from starloom.llm.arrays import GOLDEN_GAMMA, mix64, segment_indices

# A merge candidate is packed into one integer: piece rank, position in the run, and piece id.
_ID_BITS = 20
_PLACE_BITS = 8
_ID_MASK = 2**_ID_BITS - 1
_RANK_SHIFT = _ID_BITS + _PLACE_BITS

# Sentinels for pairs that form no piece: adjacent within a longer piece, or not adjacent in any.
_INSIDE = 2**62
_APART = 2**62 + 2**61

_SHORT_RUNS = (1, 4, 8, 12, 16, 32, 2**_PLACE_BITS)
_SYMBOLS_AT_ONCE = 2**19


class PairTable:
    """An open-addressing hash table mapping two adjacent symbols to their merge candidate."""

    def __init__(
        self,
        merges: dict[tuple[int, int], tuple[int, int]],
        inner_pairs: set[tuple[int, int]],
    ):
        """`merges` maps pairs to (rank, id); `inner_pairs` has all adjacent pairs within pieces."""
        entries = dict.fromkeys(inner_pairs, _INSIDE)
        entries |= {
            pair: rank << _RANK_SHIFT | piece_id
            for pair, (rank, piece_id) in merges.items()
        }
        self._bits = (8 * len(entries) + 1).bit_length()
        self._keys = np.full(2**self._bits + len(entries), -1)
        self._values = np.full(len(self._keys), _APART)
        keys = np.array([left << _ID_BITS | right for left, right in entries], np.int64)
        for key, slot, value in zip(
            keys.tolist(), self._slots(keys).tolist(), entries.values()
        ):
            while self._keys[slot] >= 0:
                slot += 1
            self._keys[slot], self._values[slot] = key, value

    def candidates(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << _ID_BITS | right
        slots = self._slots(keys)
        stored_keys = self._keys[slots]
        collisions = np.flatnonzero((stored_keys != keys) & (stored_keys >= 0))
        while len(collisions):
            slots[collisions] += 1
            stored_keys = self._keys[slots[collisions]]
            collisions = collisions[
                (stored_keys != keys[collisions]) & (stored_keys >= 0)
            ]
        return self._values[slots]

    def candidate(self, left: int, right: int) -> int:
        key = left << _ID_BITS | right
        slot = key * int(GOLDEN_GAMMA) % 2**64 >> 64 - self._bits
        while self._keys.item(slot) not in (key, -1):
            slot += 1
        return self._values.item(slot)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)


def merge_symbols(
    table: PairTable,
    symbols: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    dropout: float,
) -> np.ndarray:
    """Apply BPE merges to each text `symbols[offsets[i]:offsets[i + 1]]`, seeded by its 64-bit key.

    The result has each piece id at the position of its first character and -1 at its other
    positions. Input is processed in chunks of whole runs to limit memory overhead on long texts.
    """
    merged = symbols.copy()
    text_seeds = mix64(keys) - offsets[:-1].astype(np.uint64)
    start = stop = 0
    while stop < len(symbols):
        stop = min(start + max(_SYMBOLS_AT_ONCE, 2 * (stop - start)), len(symbols))
        chunk = np.append(symbols[start:stop].astype(np.int64), 0)
        text_offsets = offsets.clip(start, stop) - start
        initial_candidates = table.candidates(chunk[:-1], chunk[1:])
        initial_candidates[text_offsets[text_offsets > 0] - 1] = _APART
        run_bounds = np.append(0, np.flatnonzero(initial_candidates == _APART) + 1)
        if stop < len(symbols):
            run_bounds = run_bounds[:-1]
        seeds = mix64(
            np.repeat(text_seeds, np.diff(text_offsets))
            + np.arange(start, stop, dtype=np.uint64)
        )
        _Merger(
            table, chunk, initial_candidates, seeds, int(dropout * 2**32)
        ).merge_runs(run_bounds)
        merged[start:stop] = chunk[:-1]
        start += run_bounds[-1]
    return merged


class _Merger:
    """Merges runs using either a vectorized or a heap-based strategy, with identical results."""

    def __init__(
        self,
        table: PairTable,
        symbols: np.ndarray,
        initial_candidates: np.ndarray,
        seeds: np.ndarray,
        dropout_threshold: int,
    ):
        self.table = table
        self.symbols = symbols
        self.first = initial_candidates
        self.dice, self.skip = seeds, dropout_threshold
        self.after = np.arange(1, len(symbols) + 1)
        self.before = self.after - 2

    def merge_runs(self, run_bounds: np.ndarray) -> None:
        starts = run_bounds[:-1]
        sizes = np.diff(run_bounds)
        for prev_width, width in pairwise(_SHORT_RUNS):
            bucket = np.flatnonzero((sizes > prev_width) & (sizes <= width))
            self._side_by_side(starts[bucket], sizes[bucket], width)
        for run in np.flatnonzero(sizes > _SHORT_RUNS[-1]):
            self._with_heap(slice(run_bounds[run], run_bounds[run + 1]))

    def _side_by_side(self, starts: np.ndarray, sizes: np.ndarray, width: int) -> None:
        """Merge short runs together: each queue is a matrix column, and a step pops each one."""
        symbols = self.symbols
        next_idx = self.after
        prev_idx = self.before
        num_runs = len(starts)
        queues = np.full(width * num_runs, _APART)
        run_idx, pos = segment_indices(sizes - 1)
        queues[pos * num_runs + run_idx] = (
            self.first[starts[run_idx] + pos] | pos << _ID_BITS
        )

        def enqueue(run_idx: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
            pos = left - starts[run_idx]
            candidates = self.table.candidates(symbols[left], symbols[right])
            queues[pos * num_runs + run_idx] = candidates | pos << _ID_BITS

        while True:
            best = queues.reshape(width, num_runs).min(axis=0)
            if not len(run_idx := np.flatnonzero(best < _INSIDE)):
                return
            best = best[run_idx]
            piece_ids, pos = best & _ID_MASK, best >> _ID_BITS & 2**_PLACE_BITS - 1
            queues[pos * num_runs + run_idx] = _APART
            left = starts[run_idx] + pos
            hashes = _dropout_hash(self.dice[left], piece_ids.view(np.uint64))
            accepted = np.flatnonzero(hashes >= self.skip)
            run_idx, left, pos = run_idx[accepted], left[accepted], pos[accepted]
            right = next_idx[left]
            symbols[left], symbols[right] = piece_ids[accepted], -1
            queues[(pos + right - left) * num_runs + run_idx] = _APART
            successor = next_idx[left] = next_idx[right]
            prev_idx[successor] = left
            has_neighbour = np.flatnonzero(pos + successor - left < sizes[run_idx])
            enqueue(
                run_idx[has_neighbour], left[has_neighbour], successor[has_neighbour]
            )
            has_neighbour = np.flatnonzero(pos)
            enqueue(
                run_idx[has_neighbour],
                prev_idx[left[has_neighbour]],
                left[has_neighbour],
            )

    def _with_heap(self, run: slice) -> None:
        """Merge one long run, such as text without spaces, using a heap as the priority queue."""
        symbols = self.symbols[run].tolist()
        seeds = self.dice[run].tolist()
        candidates = self.first[run].tolist()
        size = len(symbols)
        next_idx = list(range(1, size + 2))
        prev_idx = list(range(-1, size))
        heap = [
            (c >> _RANK_SHIFT, pos, c)
            for pos, c in enumerate(candidates)
            if c < _INSIDE
        ]
        heapify(heap)
        while heap:
            _, left, candidate = heappop(heap)
            piece_id = candidate & _ID_MASK
            if (
                candidates[left] != candidate
                or _dropout_hash(seeds[left], piece_id) < self.skip
            ):
                continue
            right = next_idx[left]
            symbols[left], symbols[right] = piece_id, -1
            candidates[left] = candidates[right] = _APART
            next_idx[left] = next_idx[right]
            prev_idx[next_idx[left]] = left
            for pos in (prev_idx[left], left):
                if pos >= 0 and next_idx[pos] < size:
                    candidates[pos] = self.table.candidate(
                        symbols[pos], symbols[next_idx[pos]]
                    )
                    if candidates[pos] < _INSIDE:
                        heappush(
                            heap, (candidates[pos] >> _RANK_SHIFT, pos, candidates[pos])
                        )
        self.symbols[run] = symbols


def _dropout_hash(
    seed: np.ndarray | int, piece_id: np.ndarray | int
) -> np.ndarray | int:
    """Return a candidate's 32-bit multiply-shift hash, seeded by its text and position."""
    return seed * (2 * piece_id + 1) >> 32 & 2**32 - 1
