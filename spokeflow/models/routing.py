"""Finding the tree node that each of many binned rows has reached, for code that runs inside tasks."""

from __future__ import annotations

import numpy as np

CUT_BITS, FEATURE_SHIFT = 15, 32
NO_CUT = 2**CUT_BITS - 1
# Rows that are spread over more nodes than this are moved faster one by one than as a bit set for each node.
MAX_BIT_SETS = 96


class TreeRoutes:
    """The ways through a tree. A row goes to ``left``, or the node after it if its bin is above the ``cut``."""

    def __init__(self, left: np.ndarray, feature: np.ndarray, cut: np.ndarray):
        self.left, self.cut = left.astype(np.int64), cut
        # All three as one number, in which adding a bin above the cut carries into ``left``.
        self._steps = (
            feature.astype(np.int64) << FEATURE_SHIFT
            | self.left << CUT_BITS
            | NO_CUT - cut
        )

    def follow(self, binned: np.ndarray, nodes: np.ndarray, levels: int) -> np.ndarray:
        """Where each row of bins is, so many ``levels`` below its node."""
        bins = binned.ravel()
        row_starts = np.arange(0, binned.size, binned.shape[1])
        for _ in range(levels):
            nodes = self._steps.take(nodes, mode="wrap")
            tested = nodes >> FEATURE_SHIFT
            tested += row_starts
            nodes += bins.take(tested, mode="wrap")
            nodes &= 2**FEATURE_SHIFT - 1
            nodes >>= CUT_BITS
        return nodes


class RowBitsets:
    """Rows of bins, with a bit set of those above each cut. One AND then takes 64 rows through a node of any tree."""

    def __init__(self, binned: np.ndarray, offsets: np.ndarray):
        self.binned = binned
        above = np.zeros((offsets[-1], -(-len(binned) // 64) * 8), np.uint8)
        for column, first in zip(binned.T, offsets):
            column = (column - first).astype(np.uint8)
            above[first : first + column.min()] = 0xFF
            for cut in range(column.min(), column.max()):
                bits = np.packbits(column > cut)
                above[first + cut, : len(bits)] = bits
        self._above = above.view(np.uint64)

    def reaching(
        self, routes: TreeRoutes, depth: int, wanted: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The rows that are in a ``wanted`` node after ``depth`` steps from the root, and their nodes."""
        nodes = np.zeros(1, np.int64)
        members = ~np.zeros_like(self._above[:1])
        while depth and len(nodes) <= MAX_BIT_SETS:
            nodes, members = self._children(routes, nodes, members)
            depth -= 1
        if depth:
            places = _find_bitset_indices(members)[: len(self.binned)]
            nodes = routes.follow(self.binned, nodes.take(places, mode="wrap"), depth)
            rows = np.flatnonzero(wanted.take(nodes, mode="wrap"))
            return rows, nodes[rows]
        members = members[wanted[nodes]]
        nodes = nodes[wanted[nodes]]
        if not len(nodes):
            return nodes, nodes
        chosen = np.bitwise_or.reduce(members, axis=0)
        rows = np.flatnonzero(
            np.unpackbits(chosen.view(np.uint8), count=len(self.binned)).view(bool)
        )
        return rows, nodes.take(
            _find_bitset_indices(members).take(rows, mode="wrap"), mode="wrap"
        )

    def _children(
        self, routes: TreeRoutes, nodes: np.ndarray, members: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """One level on, without the nodes that get no rows. A leaf's cut counts as the last bin, so its rows stay."""
        sides = np.empty((2 * len(nodes), members.shape[1]), np.uint64)
        left = sides[: len(nodes)]
        right = sides[len(nodes) :]
        self._above.take(routes.cut[nodes], axis=0, mode="clip", out=right)
        right &= members
        np.bitwise_xor(members, right, out=left)
        nodes = routes.left[nodes]
        nodes = np.concatenate([nodes, nodes + 1])
        filled = sides.max(axis=1).nonzero()[0]
        return (
            (nodes, sides)
            if len(filled) == len(nodes)
            else (nodes[filled], sides.take(filled, axis=0))
        )


def _find_bitset_indices(members: np.ndarray) -> np.ndarray:
    """For each row, which of at most 256 disjoint bit sets holds it. Folding them in half gives one bit at a time."""
    places = np.zeros(members.shape[1] * 64, np.uint8)
    for bit in reversed(range((len(members) - 1).bit_length())):
        members, upper = members[: 2**bit].copy(), members[2**bit :]
        members[: len(upper)] |= upper
        places += places
        places += np.unpackbits(np.bitwise_or.reduce(upper, axis=0).view(np.uint8))
    return places
