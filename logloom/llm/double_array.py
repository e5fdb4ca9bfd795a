"""A double-array trie over sequences of symbols, built and walked with numpy.

A symbol's number is spelled in digits of six bits, so no node has more than 64
children.  A node is a slot; its child for a digit lies at ``base[node] +
digit``, and ``check`` there names the node it belongs to.
"""

from __future__ import annotations

import numpy as np

_DIGIT_BITS = 6
_DIGITS = 1 << _DIGIT_BITS
_NO_SLOT = -1


class DoubleArrayTrie:
    """Sequences of symbol numbers, each found again by its place in the list it was built from."""

    def __init__(self, symbols: np.ndarray, lengths: np.ndarray, n_symbols: int) -> None:
        """``symbols`` holds one sequence a row, of which the first ``lengths`` entries count; no sequence may occur twice."""
        self.width = max(1, -(-max(n_symbols - 1, 1).bit_length() // _DIGIT_BITS))
        parents, digits, ends = self._nodes(symbols, lengths)
        first_slot = _place(parents, digits, len(parents) + 1)
        slots = np.concatenate([[0], first_slot[parents] + digits])
        size = int(max(slots.max(), first_slot.max() + _DIGITS)) + 1
        self.base, self.check, self.entry = np.zeros(size, np.int32), np.full(size, _NO_SLOT, np.int32), np.full(size, -1, np.int32)
        self.base[slots] = first_slot
        self.check[slots[1:]] = slots[parents]
        self.entry[slots[ends]] = np.arange(len(ends))

    def _nodes(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Parent and digit of every node after the root, and the node at which each sequence ends."""
        at, ends, n = np.zeros(len(symbols), np.int64), np.zeros(len(symbols), np.int64), 1
        parents, digits = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for depth in range(symbols.shape[1] * self.width):
            rows = np.flatnonzero(lengths * self.width > depth)
            digit = symbols[rows, depth // self.width] >> _DIGIT_BITS * (depth % self.width) & _DIGITS - 1
            edges, child = np.unique(at[rows] << _DIGIT_BITS | digit, return_inverse=True)
            at[rows] = n + child
            n += len(edges)
            parents.append(edges >> _DIGIT_BITS)
            digits.append(edges & _DIGITS - 1)
            ends[rows] = at[rows]
        return np.concatenate(parents), np.concatenate(digits), ends

    def step(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by its symbol: which of them have such a child, and those children."""
        alive = np.arange(len(states))
        for k in range(self.width):
            following = self.base[states] + (symbols[alive] >> _DIGIT_BITS * k & _DIGITS - 1)
            found = self.check[following] == states
            alive, states = alive[found], following[found]
        return alive, states


def _place(parents: np.ndarray, digits: np.ndarray, n_nodes: int) -> np.ndarray:
    """For each node, the slot of its child with digit 0, such that no two children share a slot.

    Nodes with several children are fitted into blocks of 64 slots whose free
    places they match, the largest first; single children then fill the gaps.
    """
    masks = np.zeros(n_nodes, np.uint64)
    np.bitwise_or.at(masks, parents, np.uint64(1) << digits.astype(np.uint64))
    counts = np.bincount(parents, minlength=n_nodes)
    first_slot = np.zeros(n_nodes, np.int64)
    left = np.flatnonzero(counts > 1)
    left = left[np.argsort(-counts[left], kind="stable")]
    used = np.full(1, ~np.uint64(0))  # the root and its neighbours are never children
    while len(left):
        opened = len(used)
        used = np.concatenate([used, np.zeros(len(left) // 8 + 1, np.uint64)])
        for shift in range(16):
            tried = left[: len(used)]
            blocks = (np.arange(len(tried)) + opened + shift * 7919) % len(used)
            fits = used[blocks] & masks[tried] == 0
            used[blocks[fits]] |= masks[tried[fits]]
            first_slot[tried[fits]] = blocks[fits] * _DIGITS
            left = np.concatenate([tried[~fits], left[len(tried) :]])
            if not len(left):
                break
    single = np.flatnonzero(counts[parents] == 1)
    taken = np.unpackbits(used.astype("<u8").view(np.uint8), bitorder="little")
    free = np.flatnonzero(taken == 0)
    free = np.concatenate([free, len(taken) + np.arange(max(0, len(single) - len(free)))])[: len(single)]
    first_slot[parents[single]] = free - digits[single]
    return first_slot
