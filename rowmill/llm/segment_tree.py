"""A segment tree over the character and token counts of a text."""

from collections.abc import Sequence

import numpy as np

CHARS, TOKENS = 0, 1


class SegmentTree:
    """Character and token count sums. Node 1 is the root; node n has children 2n and 2n + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums
        self.leaves = sums.shape[1] // 2

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        """Build a tree from a two-row array of per-segment character and token counts."""
        width = 2 ** max(0, leaves.shape[1] - 1).bit_length()
        sums = np.zeros((2, 2 * width), dtype=np.int32)
        sums[:, width : width + leaves.shape[1]] = leaves
        while width > 1:
            children = sums[:, width : 2 * width]
            sums[:, width // 2 : width] = children[:, ::2] + children[:, 1::2]
            width //= 2
        return cls(sums)

    def leaf_at(self, position: int) -> int:
        """Return the index of the leaf containing the character at ``position``."""
        chars, node = self.sums[CHARS], 1
        while node < self.leaves:
            node *= 2
            if position >= chars[node]:
                position, node = position - chars[node], node + 1
        return node - self.leaves

    def extent(self, leaf: int) -> slice:
        """Return the character range covered by a leaf."""
        chars = self.sums[CHARS]
        node = self.leaves + leaf
        start = 0
        while node > 1:
            start = start + node % 2 * int(chars[node - 1])
            node = node // 2
        return slice(start, start + int(chars[self.leaves + leaf]))

    def assign(self, metric: int, leaf: int, value: int) -> None:
        """Set a leaf's character or token count and update its ancestors."""
        sums, node = self.sums[metric], self.leaves + leaf
        sums[[node >> level for level in range(node.bit_length())]] += (
            value - sums[node]
        )

    def with_leaves_split(
        self, splits: Sequence[tuple[int, np.ndarray]]
    ) -> "SegmentTree":
        """Return a new tree with the given leaves split into segments and empty leaves dropped.

        ``splits`` must be in ascending order of leaf index.
        """
        old_leaves = self.sums[:, self.leaves :]
        blocks = []
        next_leaf = 0
        for leaf, segments in splits:
            blocks += [old_leaves[:, next_leaf:leaf], segments]
            next_leaf = leaf + 1
        leaves = np.hstack([*blocks, old_leaves[:, next_leaf:]])
        return SegmentTree.over(leaves[:, leaves[CHARS] > 0])
