"""Deep-shallow suffix sorting to a bounded depth.

Based on Manzini and Ferragina, "Engineering a Lightweight Suffix Array Construction Algorithm",
2004. Multikey quicksort orders the suffixes by their leading bytes, and each group of remaining
ties is sorted with a blind trie, which needs one full comparison per suffix regardless of common
prefix length. Each step is vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyloom.llm.arrays import sliding_uint64_view, lengths_to_offsets

SHALLOW_DEPTH = 24

# Maximum group size for a trie. Larger groups stay in quicksort past the shallow depth.
_TRIE_SUFFIXES = 48
_COMPARED_BYTES = 1 << 20
_LEADING_ZEROS = np.array([8 - byte.bit_length() for byte in range(256)])


def rank_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> np.ndarray:
    """Return the inverse suffix array: for each suffix, the number of suffixes that sort before it.

    Suffixes are ordered by bucket (a small integer), then by their first ``depth`` bytes. Each must
    have at least eight such bytes. Suffixes that tie on both keys share a rank.
    """
    ranks, unresolved = _multikey_quicksort(data, starts, buckets, depth, shallow_depth)
    if len(unresolved):
        unresolved = unresolved[np.argsort(ranks[unresolved])]
        sizes = np.diff(
            np.flatnonzero(np.diff(ranks[unresolved], prepend=-1, append=-1))
        )
        tries = _BlindTries(sliding_window_view(data, depth), starts[unresolved], sizes)
        ranks[unresolved] += tries.ranks()
    return ranks


def _multikey_quicksort(
    data: np.ndarray,
    starts: np.ndarray,
    buckets: np.ndarray,
    depth: int,
    shallow_depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rank of each suffix's group, and the suffixes that still need trie sorting.

    Each pass does a three-way partition of every group on an eight-byte key. Only the partition
    equal to the pivot advances to the next eight bytes.
    """
    symbols = sliding_uint64_view(data, ">")
    ranks = np.zeros(len(starts), np.int64)
    unresolved = [np.zeros(0, np.int64)]
    # The last suffix of a group is its pivot, so shuffling once randomizes all pivots.
    active = np.random.default_rng(0).permutation(len(starts))
    group = buckets[active]
    sizes = np.bincount(group)
    first_rank = lengths_to_offsets(sizes)[:-1]
    prefix_len = np.zeros(len(sizes), np.int64)
    while len(active):
        is_tied = (sizes > 1) & (prefix_len < depth)
        needs_trie = is_tied & (prefix_len >= shallow_depth) & (sizes <= _TRIE_SUFFIXES)
        needs_split = is_tied & ~needs_trie
        is_active = needs_split[group]
        finished = active[~is_active]
        finished_group = group[~is_active]
        ranks[finished] = first_rank[finished_group]
        unresolved.append(finished[needs_trie[finished_group]])
        active = active[is_active]
        group = (np.cumsum(needs_split) - 1)[group[is_active]]
        first_rank = first_rank[needs_split]
        prefix_len = prefix_len[needs_split]

        symbol = symbols[
            starts[active] + np.minimum(prefix_len, depth - 8)[group]
        ].astype(np.uint64)
        pivots = np.empty(len(prefix_len), np.uint64)
        pivots[group] = symbol
        pivot = pivots[group]
        group = 3 * group + (symbol >= pivot) + (symbol > pivot)
        sizes = np.bincount(group, minlength=3 * len(prefix_len))
        first_rank = np.repeat(first_rank, 3)
        prefix_len = np.repeat(prefix_len, 3)
        first_rank[1::3] += sizes[::3]
        first_rank[2::3] += sizes[::3] + sizes[1::3]
        prefix_len[1::3] += 8
    return ranks, np.concatenate(unresolved)


class _BlindTries:
    """One binary blind trie per group of suffixes. A node stores only which bit it branches on.

    Inserting suffix ``i`` creates at most one internal node, which also has index ``i``. A link
    holds either an internal node index, or ``~i`` for the leaf of suffix ``i``. The child links of
    node ``i`` are at ``2i`` and ``2i + 1``, and the root links are stored after all child links.
    """

    def __init__(self, prefixes: np.ndarray, starts: np.ndarray, sizes: np.ndarray):
        self._prefixes, self._starts = prefixes, starts
        offsets = lengths_to_offsets(sizes)[:-1]
        self._root_link = np.repeat(2 * len(starts) + np.arange(len(sizes)), sizes)
        self._links = np.concatenate([np.zeros(2 * len(starts), np.int64), ~offsets])
        self._branch_bit = np.zeros(len(starts), np.int64)
        batch_size = max(_COMPARED_BYTES // prefixes.shape[1], 1)
        for position in range(1, sizes.max()):
            offsets = offsets[sizes > position]
            sizes = sizes[sizes > position]
            for start in range(0, len(offsets), batch_size):
                self._insert(offsets[start : start + batch_size] + position)

    def ranks(self) -> np.ndarray:
        """Return each suffix's rank within its group: the number of suffixes left of its leaf."""
        ranks = np.zeros(len(self._starts), np.int64)
        left_counts = np.zeros_like(ranks)
        suffixes = np.arange(len(ranks))
        nodes = self._links[self._root_link]
        while (is_internal := nodes >= 0).any():
            suffixes = suffixes[is_internal]
            nodes = nodes[is_internal]
            side = self._bit(suffixes, self._branch_bit[nodes])
            np.add.at(left_counts, nodes, 1 - side)
            ranks[suffixes] += side * left_counts[nodes]
            nodes = self._links[2 * nodes + side]
        return ranks

    def _insert(self, suffixes: np.ndarray) -> None:
        """Insert one suffix into each of several tries. Equal suffixes share a leaf."""
        max_bits = np.full(len(suffixes), 8 * self._prefixes.shape[1])
        leaves = ~self._links[self._descend(suffixes, max_bits)]
        diff = (
            self._prefixes[self._starts[suffixes]]
            ^ self._prefixes[self._starts[leaves]]
        )
        prefix_len = (diff != 0).argmax(axis=1)
        first_diff = diff[np.arange(len(suffixes)), prefix_len]
        is_new = first_diff != 0
        suffixes = suffixes[is_new]
        bits = (8 * prefix_len + _LEADING_ZEROS[first_diff])[is_new]

        parent_link = self._descend(suffixes, bits)
        side = self._bit(suffixes, bits)
        self._branch_bit[suffixes] = bits
        self._links[2 * suffixes + side] = ~suffixes
        self._links[2 * suffixes + 1 - side] = self._links[parent_link]
        self._links[parent_link] = suffixes

    def _descend(self, suffixes: np.ndarray, stop_bits: np.ndarray) -> np.ndarray:
        """Return each suffix's first link to a leaf or a node branching at or past ``stop_bits``."""
        link = self._root_link[suffixes]
        active = np.arange(len(suffixes))
        while len(active):
            active = active[self._links[link[active]] >= 0]
            active = active[
                self._branch_bit[self._links[link[active]]] < stop_bits[active]
            ]
            nodes = self._links[link[active]]
            link[active] = 2 * nodes + self._bit(
                suffixes[active], self._branch_bit[nodes]
            )
        return link

    def _bit(self, suffixes: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return (
            self._prefixes[self._starts[suffixes], bits >> 3] >> (7 - (bits & 7))
        ) & 1
