"""Trees as balanced parentheses, with the searches that subtree statistics need."""

from __future__ import annotations

import numpy as np

#: Parentheses whose smallest excess is kept in one number.
BLOCK = 64


class Parentheses:
    """A tree as one bit for each parenthesis: nodes in preorder open with 1 and close with 0.

    The excess at a place is the number of nodes still open there. Its minimum is kept for blocks, then for pairs of blocks,
    pairs of those and so on, so that the parenthesis that closes a node is found without reading what lies between.
    """

    def __init__(self, depths: np.ndarray):
        """``depths`` are those of the nodes in preorder; the first is the root's, 0."""
        n = len(depths)
        self.opens = 2 * np.arange(n) - depths
        self.bits = np.zeros(2 * n, np.int8)
        self.bits[self.opens] = 1
        excess = np.cumsum(2 * self.bits.astype(np.int64) - 1)
        blocks = 1 << max(0, (-(-2 * n // BLOCK) - 1).bit_length())
        self.excess = np.full(blocks * BLOCK, -1)  # below all that is searched for, so every search ends
        self.excess[: 2 * n] = excess
        self.low = [self.excess.reshape(-1, BLOCK).min(axis=1)]
        while len(self.low[-1]) > 1:
            self.low.append(self.low[-1].reshape(-1, 2).min(axis=1))

    def _in_block(self, at: np.ndarray, goal: np.ndarray) -> np.ndarray:
        """First place from ``at`` to the end of its block with an excess of at most ``goal``; -1 if there is none."""
        out, live = np.full(len(at), -1), np.arange(len(at))
        at = at.copy()
        while len(live):
            hit = self.excess[at[live]] <= goal[live]
            out[live[hit]] = at[live[hit]]
            at[live] += 1
            live = live[~hit & (at[live] % BLOCK != 0)]
        return out

    def findclose(self, nodes: np.ndarray) -> np.ndarray:
        """The place of the parenthesis that closes each of ``nodes`` (preorder numbers)."""
        start = self.opens[nodes]
        goal = self.excess[start] - 1
        out = self._in_block(start, goal)
        far = np.flatnonzero(out < 0)
        if not len(far):
            return out
        goal, block, level = goal[far], start[far] // BLOCK, np.zeros(len(far), np.int64)
        live = np.arange(len(far))
        # Climb until the neighbour to the right reaches low enough, then go down to its first block that does.
        for height, low in enumerate(self.low):
            right = block[live] + 1
            hit = (block[live] % 2 == 0) & (low[np.minimum(right, len(low) - 1)] <= goal[live])
            level[live[hit]] = height
            block[live] = np.where(hit, right, block[live] // 2)
            live = live[~hit]
        for height in range(len(self.low) - 1, 0, -1):
            down = np.flatnonzero(level == height)
            left = block[down] * 2
            block[down] = left + (self.low[height - 1][left] > goal[down])
            level[down] = height - 1
        out[far] = self._in_block(block * BLOCK, goal)
        return out

    def subtrees(self) -> np.ndarray:
        """The preorder number after the last node of each node's subtree."""
        nodes = np.arange(len(self.opens))
        return nodes + (self.findclose(nodes) - self.opens + 1) // 2

    def leaves(self) -> np.ndarray:
        """Whether each node closes where it opens."""
        return self.bits[self.opens + 1] == 0


def before(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each place; a subtree's sum is the difference between two of them."""
    return np.append(0, np.cumsum(values))


def smallest(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Smallest value of each stretch from ``start`` to before ``end``."""
    out, size = np.empty(len(start), values.dtype), end - start
    step = 1
    while True:
        now = (size >= step) & (size < 2 * step)
        out[now] = np.minimum(values[start[now]], values[end[now] - step])
        if step >= len(values):
            return out
        values, step = np.minimum(values[: len(values) - step], values[step:]), 2 * step
