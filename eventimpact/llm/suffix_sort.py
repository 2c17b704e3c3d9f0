"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes, which resolves most of them. The
remaining ties share long prefixes, so they are sorted with blind tries to avoid repeated
comparisons. Each step processes all buckets together so that the work runs in NumPy.
"""

import numpy as np

from eventimpact.llm.arrays import sliding_uint64_view, lengths_to_offsets

WORD_SIZE = 8
SHALLOW_DEPTH = 16
# Number of leading zero bits in each nonzero byte value.
LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def deep_shallow_sort(
    data: np.ndarray,
    suffixes: np.ndarray,
    bucket_starts: np.ndarray,
    depth: int,
    shallow_depth: int = SHALLOW_DEPTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the ``suffixes`` of ``data`` by their first ``depth`` bytes within each bucket.

    ``bucket_starts`` is true for the first suffix of each bucket. Returns the sort order as indices
    into ``suffixes``, and a mask marking the start of each run of suffixes equal up to ``depth``.
    """
    shallow_depth = min(shallow_depth, depth)
    order = np.arange(len(suffixes))
    group_starts = bucket_starts.copy()
    _multikey_quicksort(data, suffixes, order, group_starts, shallow_depth)
    tied = _find_tied_indices(group_starts)
    if len(tied) and shallow_depth < depth:
        tails = np.lib.stride_tricks.sliding_window_view(data, depth - shallow_depth)
        ranks = BlindTries(
            tails[suffixes[order[tied]] + shallow_depth], group_starts[tied]
        ).ranks()
        rank_order = np.argsort(ranks, kind="stable")
        order[tied] = order[tied[rank_order]]
        group_starts[tied[1:]] = np.diff(ranks[rank_order]) > 0
    return order, group_starts


def _find_tied_indices(group_starts: np.ndarray) -> np.ndarray:
    """Return the indices that belong to groups of two or more elements."""
    return np.flatnonzero(~(group_starts & np.append(group_starts[1:], True)))


def _multikey_quicksort(
    data: np.ndarray,
    suffixes: np.ndarray,
    order: np.ndarray,
    group_starts: np.ndarray,
    max_depth: int,
) -> None:
    """Refine ``order`` and ``group_starts`` in place, comparing eight-byte words.

    Each pass does a three-way partition of every unresolved group, using its middle element as the
    pivot. The equal partition advances to the next word; the other two stay at their current depth.
    """
    words = sliding_uint64_view(data, ">")
    active = _find_tied_indices(group_starts)
    depths = np.zeros(len(active), np.int64)
    while len(active):
        members = order[active]
        excess_bits = (8 * np.maximum(depths + WORD_SIZE - max_depth, 0)).astype(
            np.uint64
        )
        keys = words[suffixes[members] + depths] >> excess_bits
        group_offsets = np.flatnonzero(group_starts[active])
        sizes = np.diff(group_offsets, append=len(active))
        pivots = np.repeat(keys[group_offsets + sizes // 2], sizes)
        partition_ids = (
            np.repeat(3 * group_offsets, sizes) + (keys >= pivots) + (keys > pivots)
        )
        permutation = np.argsort(partition_ids, kind="stable")
        order[active] = members[permutation]
        group_starts[active[1:]] = np.diff(partition_ids[permutation]) > 0
        depths += WORD_SIZE * (keys == pivots)[permutation]
        unresolved = _find_tied_indices(group_starts[active])
        unresolved = unresolved[depths[unresolved] < max_depth]
        active = active[unresolved]
        depths = depths[unresolved]


class BlindTries:
    """One binary Patricia trie for each group of rows of the byte matrix ``strings``.

    A node stores only the index of the bit it tests. A lookup follows those bits to a leaf and then
    compares the full string with that leaf. ``links`` holds each trie's root, followed by two
    children per node. A node is encoded as the slot of its first child, and a leaf as ``~row``.
    """

    def __init__(self, strings: np.ndarray, group_starts: np.ndarray):
        group_offsets = np.flatnonzero(group_starts)
        self.strings = strings
        self.root_slots = np.cumsum(group_starts) - 1
        self.n_tries = self.n_slots = len(group_offsets)
        self.links = np.zeros(2 * len(strings), np.int64)
        self.links[: len(group_offsets)] = ~group_offsets
        self.tested_bit = np.zeros(2 * len(strings), np.int64)
        self.leaf_of = group_offsets[self.root_slots]
        pending = np.flatnonzero(~group_starts)
        while len(pending):
            pending = self._insert(pending)

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each string's leaf across all tries."""
        levels, slots = [], np.arange(self.n_tries)
        while len(slots := slots[self.links[slots] >= 0]):
            levels.append((slots, self.links[slots]))
            slots = np.concatenate([self.links[slots], self.links[slots] + 1])
        n_leaves = np.ones(self.n_slots, np.int64)
        for slots, children in reversed(levels):
            n_leaves[slots] = n_leaves[children] + n_leaves[children + 1]
        leftmost = lengths_to_offsets(n_leaves)[:-1]
        for slots, children in levels:
            leftmost[children] = leftmost[slots]
            leftmost[children + 1] = leftmost[slots] + n_leaves[children]
        leaves = np.flatnonzero(self.links[: self.n_slots] < 0)
        leaf_ranks = np.empty(len(self.strings), np.int64)
        leaf_ranks[~self.links[leaves]] = leftmost[leaves]
        return leaf_ranks[self.leaf_of]

    def _insert(self, rows: np.ndarray) -> np.ndarray:
        """Map duplicates to their leaves, insert one new string per edge and return pending rows."""
        leaves = ~self.links[self._descend(rows)]
        byte_strings = self.strings.view(f"S{self.strings.shape[1]}")[:, 0]
        is_new = byte_strings[rows] != byte_strings[leaves]
        self.leaf_of[rows] = leaves
        rows, leaves = rows[is_new], leaves[is_new]

        differences = self.strings[rows] ^ self.strings[leaves]
        byte_index = (differences != 0).argmax(axis=1)
        bit_index = (
            8 * byte_index
            + LEADING_ZEROS[differences[np.arange(len(rows)), byte_index]]
        )
        # Resolve insert conflicts randomly; otherwise sorted input could add only one leaf per pass.
        permutation = np.random.default_rng(len(rows)).permutation(len(rows))
        slots, selected = np.unique(
            self._descend(rows, bit_index)[permutation], return_index=True
        )
        selected = permutation[selected]
        inserted = rows[selected]
        bit_index = bit_index[selected]

        nodes = self.n_slots + 2 * np.arange(len(slots))
        side = self._bits(inserted, bit_index)
        self.links[nodes + side] = ~inserted
        self.links[nodes + 1 - side] = self.links[slots]
        self.links[slots] = nodes
        self.tested_bit[nodes] = bit_index
        self.leaf_of[inserted] = inserted
        self.n_slots += 2 * len(slots)
        return np.delete(rows, selected)

    def _descend(
        self, rows: np.ndarray, stop_bit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the slot where each string hits a leaf or a node testing ``stop_bit`` or later."""
        slots = self.root_slots[rows]
        active = np.arange(len(rows))
        while len(active):
            nodes = self.links[slots[active]]
            can_descend = nodes >= 0
            if stop_bit is not None:
                can_descend &= self.tested_bit[nodes] < stop_bit[active]
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = nodes + self._bits(rows[active], self.tested_bit[nodes])
        return slots

    def _bits(self, rows: np.ndarray, bit_index: np.ndarray) -> np.ndarray:
        return (self.strings[rows, bit_index >> 3] >> (7 - (bit_index & 7))) & 1
