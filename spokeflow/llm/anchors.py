"""Minimizer-based suffix sampling and byte comparisons to find the exact boundaries of repeats.

The *anchor* (minimizer) of a position is the position with the smallest hash among the next ``window``.
It depends only on the following bytes, so identical substrings have anchors at identical offsets. A
sparse suffix array over the anchors therefore finds every long repeat at a fraction of the full size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from spokeflow.functions.runs import find_run_starts
from spokeflow.llm.batches import MIX_1, sliding_uint64_words, hash_windows

_POSITION_BATCH_SIZE = 1 << 15
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class AnchorParams:
    """Anchor sampling parameters derived from the minimum repeat length."""

    length: int

    @property
    def window(self) -> int:
        """The number of candidate positions in each minimizer window."""
        return max(self.length // 3, 1)

    @property
    def gram(self) -> int:
        """The number of bytes hashed at each position."""
        return min(max(self.length // 4, 1), 8)

    @property
    def hop(self) -> int:
        """The minimum distance from an anchor to its successor, sized so eight consecutive seeds span a repeat."""
        return max(-((self.window + self.gram - 1 - self.length) // 8), 1)

    @property
    def seed(self) -> int:
        """The prefix length for the initial anchor ranking. This prefix determines the successor's position."""
        return min(self.hop + self.window + self.gram - 1, self.length)

    @property
    def doublings(self) -> int:
        """The number of prefix-doubling rounds needed for every ranked prefix to reach the repeat length."""
        return (-((self.seed - self.length) // self.hop)).bit_length()

    def anchors(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """Return the index of the text containing each anchor, and a dict of anchor columns.

        ``pos`` is the anchor's offset in that text, ``seed`` the fingerprint of its seed, and ``jump`` the
        distance to its successor. Full-length substrings that select the anchor start between ``far`` and
        ``near`` bytes before it; there are none if ``near`` exceeds ``far``.
        """
        words = sliding_uint64_words(data)
        first_starts, positions = self._picks(words)
        last_starts = np.append(first_starts[1:], len(data))[: len(first_starts)] - 1
        successors = positions[
            np.searchsorted(first_starts, positions + self.hop, "right") - 1
        ]
        text_indices = (
            np.minimum(np.searchsorted(offsets, positions, "right"), len(offsets) - 1)
            - 1
        )
        begin = offsets[text_indices]
        end = offsets[text_indices + 1]
        is_valid = (
            (last_starts >= begin)
            & (positions + self.seed <= end)
            & (end - begin >= self.length)
        )
        columns = {
            "pos": positions - begin,
            "jump": successors - positions,
            "far": positions - np.maximum(first_starts, begin),
            "near": positions - np.minimum(last_starts, end - self.length),
        }
        columns = {
            name: values[is_valid].astype(np.int32) for name, values in columns.items()
        }
        return text_indices[is_valid], {
            **columns,
            "seed": hash_windows(words, positions[is_valid], self.seed),
        }

    def compare(
        self, contexts: np.ndarray, near: np.ndarray, far: np.ndarray
    ) -> Iterator[tuple]:
        """Yield each distance before the anchor, its rows with duplicate substrings, and one row per distinct substring.

        Each row of ``contexts`` holds ``window - 1`` bytes before an anchor and ``length`` bytes starting at it.
        Two substrings are equal if they match far enough in both directions, which takes one sort per direction.
        """
        backward = _SortedRows(contexts[:, self.window - 1 :: -1])
        forward = _SortedRows(contexts[:, self.window - 1 :])
        for distance in range(self.window):
            rows = np.flatnonzero((near <= distance) & (distance <= far))
            substring_ids = backward.classes(distance + 1, rows) * len(contexts)
            substring_ids += forward.classes(self.length - distance, rows)
            order = np.argsort(substring_ids)
            starts = find_run_starts(substring_ids[order])
            counts = np.diff(starts, append=len(rows))
            yield distance, rows[order[(counts > 1).repeat(counts)]], rows[
                order[starts]
            ]

    def _picks(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each anchor's first window start and its position. Hash ties resolve to the leftmost position."""
        first_starts = [np.zeros(0, np.int64)]
        positions = [np.zeros(0, np.int64)]
        local_indices = np.arange(
            _POSITION_BATCH_SIZE + self.window - 1, dtype=np.uint64
        )
        multiplier = MIX_1 << np.uint64(64 - 8 * self.gram)
        for start in range(0, len(words) - self.window + 1, _POSITION_BATCH_SIZE):
            keys = words[start : start + len(local_indices)] * multiplier
            keys &= ~_LOW_32_BITS_MASK
            keys |= local_indices[: len(keys)]
            covered = 1
            while covered < self.window:
                step = min(covered, self.window - covered)
                keys = np.minimum(keys[:-step], keys[step:])
                covered = covered + step
            run_starts = find_run_starts(keys)
            first_starts.append(start + run_starts)
            positions.append(
                start + (keys[run_starts] & _LOW_32_BITS_MASK).astype(np.int64)
            )
        first_starts = np.concatenate(first_starts)
        positions = np.concatenate(positions)
        distinct = find_run_starts(positions)
        return first_starts[distinct], positions[distinct]


class _SortedRows:
    """Sort ranks and longest common prefix (LCP) array for rows of bytes."""

    def __init__(self, rows: np.ndarray):
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"S{rows.shape[1]}").ravel())
        rows = rows[order]
        mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
        np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
        self._places = np.argsort(order)
        self._shared = mismatches.argmax(axis=1)

    def classes(self, length: int, rows: np.ndarray) -> np.ndarray:
        """Return equivalence class ids for ``rows``, equal if and only if their first ``length`` bytes match."""
        return np.cumsum(self._shared < length)[self._places[rows]]
