"""Signature trees for finding candidate pairs of sets that may meet a Jaccard threshold.

A leaf is a set's bitmap, with each element hashed to one bit. An internal node stores the bitwise
OR of its descendants' bitmaps and the range of their set sizes. Two trees are traversed together,
and a node pair is pruned along with its subtrees when the upper bound on its overlap is too small.
There are no false negatives.

Many trees are built and traversed at once, as a forest stored level by level.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

import numpy as np

from starloom.llm.arrays import segment_indices

FAN_OUT = 4

_BITMAP_WORDS_PER_BATCH = 2**19


def signature(hashes: np.ndarray, bits: int) -> bytes:
    """Return the bitmap signature of a set of hashes. `bits` must be a power of two."""
    bitmap = np.zeros(bits, bool)
    bitmap[hashes & np.uint64(bits - 1)] = True
    return np.packbits(bitmap).tobytes()


def fold_bitmaps(words: np.ndarray, sizes: np.ndarray, bits: int) -> np.ndarray:
    """OR-fold concatenated bitmaps of `sizes` 64-bit words down to `bits` bits each."""
    width = bits // 64
    chunk_counts = sizes // width
    return np.bitwise_or.reduceat(
        words.reshape(-1, width), np.cumsum(chunk_counts) - chunk_counts
    )


@dataclass(frozen=True)
class _TreeLevel:
    """All nodes at one height. `hidden` is an upper bound on the hash collisions within a set."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    hidden: np.ndarray
    tags: np.ndarray
    leaves: np.ndarray
    children: np.ndarray

    def parents(self, starts: np.ndarray) -> Self:
        """Build the parent level, where `starts` is the index of each parent's first child."""
        children = np.append(starts, len(self.tags))
        return _TreeLevel(
            bitmaps=np.bitwise_or.reduceat(self.bitmaps, starts),
            smallest=np.minimum.reduceat(self.smallest, starts),
            largest=np.maximum.reduceat(self.largest, starts),
            hidden=np.maximum.reduceat(self.hidden, starts),
            tags=np.bitwise_and.reduceat(self.tags, starts),
            leaves=self.leaves[children],
            children=children,
        )

    def below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each child of `nodes`, its parent's position in `nodes` and its own index."""
        first_child = self.children[nodes]
        parent_idx, child_offset = segment_indices(
            self.children[nodes + 1] - first_child
        )
        return parent_idx, first_child[parent_idx] + child_offset


class SignatureForest:
    """Signature trees over consecutive runs of sets. Pruning works best on runs sorted by size.

    Two sets whose tags share a bit are never paired; the caller compares them elsewhere.
    """

    def __init__(
        self,
        bitmaps: np.ndarray,
        sizes: np.ndarray,
        tags: np.ndarray,
        tree_sizes: np.ndarray,
    ):
        offsets = np.arange(len(sizes) + 1)
        collisions = sizes - _popcount(bitmaps)
        self._levels = [
            _TreeLevel(bitmaps, sizes, sizes, collisions, tags, offsets, offsets)
        ]
        self._pairs_at_once = max(1, _BITMAP_WORDS_PER_BATCH // bitmaps.shape[1])
        while tree_sizes.max() > 1:
            _, position = segment_indices(tree_sizes)
            self._levels.append(
                self._levels[-1].parents(np.flatnonzero(position % FAN_OUT == 0))
            )
            tree_sizes = -(-tree_sizes // FAN_OUT)

    def candidates(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate set pairs `i < j` from the tree pairs `left <= right`."""
        root_height = len(self._levels) - 1
        stack = [(root_height, left, root_height, right)]
        while stack:
            left_height, left, right_height, right = stack.pop()
            if len(left) > (batch_size := self._pairs_at_once):
                stack.append(
                    (left_height, left[batch_size:], right_height, right[batch_size:])
                )
                left = left[:batch_size]
                right = right[:batch_size]
            left_level = self._levels[left_height]
            right_level = self._levels[right_height]
            left, right = _prune_node_pairs(
                left_level, left, right_level, right, threshold
            )
            if not len(left):
                continue
            if left_height == right_height == 0:
                yield left, right
            elif left_height >= right_height:
                pair_idx, left = left_level.below(left)
                stack.append((left_height - 1, left, right_height, right[pair_idx]))
            else:
                pair_idx, right = right_level.below(right)
                stack.append((left_height, left[pair_idx], right_height - 1, right))


def _prune_node_pairs(
    left_level: _TreeLevel,
    left: np.ndarray,
    right_level: _TreeLevel,
    right: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the node pairs that may contain similar sets, filtering by size and then by bitmap."""
    numerator, denominator = threshold.as_integer_ratio()

    def may_meet_threshold(overlap: np.ndarray) -> np.ndarray:
        left_size = left_level.smallest[left]
        right_size = right_level.smallest[right]
        union = np.maximum(
            left_size + right_size - overlap, np.maximum(left_size, right_size)
        )
        return denominator * overlap >= numerator * union

    keep = may_meet_threshold(
        np.minimum(left_level.largest[left], right_level.largest[right])
    )
    keep &= left_level.leaves[left] < right_level.leaves[right + 1] - 1
    keep &= (left_level.tags[left] & right_level.tags[right]) == 0
    left, right = left[keep], right[keep]
    common_bits = _popcount(left_level.bitmaps[left] & right_level.bitmaps[right])
    keep = may_meet_threshold(
        common_bits + np.minimum(left_level.hidden[left], right_level.hidden[right])
    )
    return left[keep], right[keep]


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
