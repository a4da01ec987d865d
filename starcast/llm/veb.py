"""Binary Merkle trees in van Emde Boas layout (Prokop, 1999).

A tree is split at half its height. The top half is stored first, followed by each bottom subtree, all laid out
recursively. The layout is cache-oblivious: a leaf-to-root path touches few memory blocks, regardless of cache line
or page size. No pointers are stored; `node_slots` computes each node's position.
"""

from __future__ import annotations

from binascii import hexlify
from hashlib import sha256
from typing import NamedTuple

import numpy as np

DIGEST_DTYPE = np.dtype("V32")
HEX_DIGITS = 2 * DIGEST_DTYPE.itemsize


def node_slots(height: int, level: int, index: np.ndarray) -> np.ndarray:
    """Return the slots of nodes in a tree of the given height. Leaves are level 0, and `index` counts from the left."""
    levels = height + 1
    depth = height - level
    slot = np.zeros_like(index)
    while levels > 1:
        top_levels = levels // 2
        if depth < top_levels:
            levels = top_levels
        else:
            levels = levels - top_levels
            depth = depth - top_levels
            slot += (2**top_levels - 1) + (index >> depth) * (2**levels - 1)
            index = index & (2**depth - 1)
    return slot


class Subtree(NamedTuple):
    """The node digests of a Merkle tree whose rightmost leaves may be missing. Slots of missing nodes are zero."""

    height: int
    n_leaves: int
    nodes: np.ndarray

    @classmethod
    def over(cls, leaf_digests: bytes, height: int) -> Subtree:
        """Build a tree from concatenated digests. A parent is the SHA-256 of its one or two hex-encoded children."""
        tree = cls(
            height,
            len(leaf_digests) // DIGEST_DTYPE.itemsize,
            np.zeros(2 ** (height + 1) - 1, DIGEST_DTYPE),
        )
        tree.nodes[tree._slots(0)] = np.frombuffer(leaf_digests, DIGEST_DTYPE)
        for level in range(height):
            children = hexlify(tree.nodes[tree._slots(level)].tobytes())
            pairs = (
                children[start : start + 2 * HEX_DIGITS]
                for start in range(0, len(children), 2 * HEX_DIGITS)
            )
            parents = b"".join(sha256(pair).digest() for pair in pairs)
            tree.nodes[tree._slots(level + 1)] = np.frombuffer(parents, DIGEST_DTYPE)
        return tree

    @property
    def root(self) -> str:
        return self.nodes[0].tobytes().hex()

    def siblings(self, leaf_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right sibling slots at each level of each leaf's path to the root, or -1 if absent."""
        left, right = np.full((2, len(leaf_indices), self.height), -1)
        for level in range(self.height):
            sibling = (leaf_indices >> level) ^ 1
            slots = np.where(
                sibling < self._width(level),
                node_slots(self.height, level, sibling),
                -1,
            )
            left[:, level], right[:, level] = np.where(
                sibling & 1, -1, slots
            ), np.where(sibling & 1, slots, -1)
        return left, right

    def _width(self, level: int) -> int:
        return -(-self.n_leaves >> level)

    def _slots(self, level: int) -> np.ndarray:
        return node_slots(self.height, level, np.arange(self._width(level)))
