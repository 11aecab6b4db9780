"""Deep-shallow suffix sorting.

See Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm" (2004).
Multikey quicksort is fast when suffixes differ early but inefficient when they share long prefixes,
so it stops at a shallow depth. Each group that is still tied is then sorted with a blind trie,
whose nodes store only the depth at which their suffixes diverge and skip the bytes in between.

Both phases are vectorized across all unsorted groups.
"""

import numpy as np

SHALLOW_BYTES = 16


def deep_shallow_sort(
    suffixes: np.ndarray, shallow_bytes: int = SHALLOW_BYTES
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows of a byte matrix lexicographically.

    Returns the row indices in sorted order and the longest common prefix (LCP) array: the number
    of leading bytes that each sorted row shares with the previous one.
    """
    count, width = suffixes.shape
    padded = np.zeros((count, width // 8 * 8 + 8), np.uint8)
    padded[:, :width] = suffixes
    groups = _SortGroups(count)
    _multikey_quicksort(
        groups, padded.view(">u8")[:, : shallow_bytes // 8].astype(np.uint64)
    )
    _blind_trie_sort(groups, padded)
    lcp = np.zeros(count, np.int64)
    sorted_rows = padded[groups.order]
    lcp[1:] = np.minimum(_first_mismatch(sorted_rows[1:], sorted_rows[:-1]), width)
    return groups.order, lcp


class _SortGroups:
    """A permutation split into groups that are mutually ordered but not yet sorted internally."""

    def __init__(self, count: int):
        self.order = np.arange(count)
        self.begins = np.zeros(count + 1, bool)
        self.begins[[0, count]] = True

    def tied(self, positions: np.ndarray) -> np.ndarray:
        """Return the positions whose group has more than one member."""
        return positions[~(self.begins[positions] & self.begins[positions + 1])]

    def layout(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each group's start index within `positions`, and each position's group id."""
        is_group_start = self.begins[positions]
        return np.flatnonzero(is_group_start), np.cumsum(is_group_start) - 1

    def split(self, positions: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Reorder `positions` into one group per group id and return the permutation applied."""
        permutation = np.argsort(group_ids, kind="stable")
        self.order[positions] = self.order[positions[permutation]]
        self.begins[positions[1:]] = np.diff(group_ids[permutation]) > 0
        return permutation


def _multikey_quicksort(groups: _SortGroups, keys: np.ndarray) -> None:
    """Partition groups three ways around a pivot; only the equal part advances to its next key."""
    rng = np.random.default_rng(0)
    depth = np.zeros(len(keys), np.int64)
    positions = np.arange(len(keys))
    while len(positions := groups.tied(positions[depth[positions] < keys.shape[1]])):
        starts, group_ids = groups.layout(positions)
        key = keys[groups.order[positions], depth[positions]]
        pivot = key[starts + rng.integers(np.diff(starts, append=len(positions)))][
            group_ids
        ]
        permutation = groups.split(
            positions, 3 * group_ids + (key >= pivot) + (key > pivot)
        )
        depth[positions] += (key == pivot)[permutation]


def _blind_trie_sort(groups: _SortGroups, suffixes: np.ndarray) -> None:
    """Sort each tied group by building a blind trie level by level.

    A node skips to the first byte at which any two of its suffixes differ and has one child for
    each value of that byte. A node whose suffixes are all equal is a leaf.
    """
    max_depth = suffixes.shape[1] - 1
    positions = np.arange(len(suffixes))
    while len(positions := groups.tied(positions)):
        starts, node_ids = groups.layout(positions)
        rows = groups.order[positions]
        mismatch_depth = _first_mismatch(
            suffixes[rows], suffixes[rows[starts][node_ids]]
        )
        depth = np.minimum.reduceat(mismatch_depth, starts)[node_ids]
        groups.split(positions, 256 * node_ids + suffixes[rows, depth])
        positions = positions[depth < max_depth]


def _first_mismatch(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the first column where each row pair differs, or the last (padding) one if equal."""
    differs = left != right
    differs[:, -1] = True
    return differs.argmax(axis=1)
