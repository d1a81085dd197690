"""A bidirectional FM-index over a list of words (Lam et al., 2009), with vectorized multi-pattern search.

The words are concatenated into one cyclic text, each preceded by a delimiter. A pattern is represented
by two suffix array intervals of equal length, one for the text and one for its reverse. Keeping both
synchronized allows the pattern to be extended in either direction.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from spokeflow.llm.batches import sizes_to_offsets

DELIMITER = 0

# Row indices of the pattern matrix (one column per pattern): the interval start used for left
# extension, the interval start used for right extension, and the occurrence count.
LEFT, RIGHT, COUNT = range(3)


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of a cyclic text, which must not be a repetition of a shorter string."""
    ranks, prefix_length = text.astype(np.int64), 1
    while True:
        # Pack as many prefix-doubling steps as fit in an int64 before each sort.
        while (
            bit_width := int(ranks.max()).bit_length() or 1
        ) < 32 and prefix_length < len(text):
            ranks = ranks << bit_width | np.roll(ranks, -prefix_length)
            prefix_length = 2 * prefix_length
        order = np.argsort(ranks)
        ranks[order] = sizes_to_offsets(np.diff(ranks[order]) > 0)
        if ranks[order[-1]] == len(text) - 1 or prefix_length >= len(text):
            return order


class _BurrowsWheelerTransform:
    """A BWT stored as a wavelet matrix, so time and space per symbol are logarithmic in the alphabet size."""

    def __init__(self, last: np.ndarray):
        self._planes = []
        for bit in reversed(range(int(last.max()).bit_length())):
            is_zero = last >> bit & 1 == 0
            self._planes.append((bit, sizes_to_offsets(is_zero)))
            last = np.concatenate((last[is_zero], last[~is_zero]))
        _, first_indices, counts = np.unique(
            last, return_index=True, return_counts=True
        )
        self._to_rank = sizes_to_offsets(counts)[:-1] - first_indices

    def follow(
        self, bounds: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run one backward search step, prepending one symbol per suffix array interval.

        Return the new bounds and the count of smaller BWT symbols in each original interval.
        """
        smaller_counts = np.zeros(len(symbols), np.int64)
        for bit, zero_prefix_counts in self._planes:
            zero_ranks = zero_prefix_counts[bounds]
            is_set = symbols >> bit & 1
            smaller_counts += is_set * (zero_ranks[1] - zero_ranks[0])
            bounds = np.where(
                is_set, zero_prefix_counts[-1] + bounds - zero_ranks, zero_ranks
            )
        return bounds + self._to_rank[symbols], smaller_counts

    def symbols_in(self, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct BWT symbols in each interval as parallel arrays of interval indices and symbols."""
        interval_indices = np.arange(bounds.shape[1])
        symbols = np.zeros(bounds.shape[1], np.int64)
        for bit, zero_prefix_counts in self._planes:
            zero_ranks = zero_prefix_counts[bounds]
            bounds = np.hstack(
                (zero_ranks, zero_prefix_counts[-1] + bounds - zero_ranks)
            )
            non_empty = bounds[1] > bounds[0]
            bounds = bounds[:, non_empty]
            interval_indices = np.tile(interval_indices, 2)[non_empty]
            symbols = np.concatenate((symbols, symbols | 1 << bit))[non_empty]
        return interval_indices, symbols


class WordIndex:
    """A bidirectional FM-index over distinct, non-empty words.

    Word ``w`` starts at ``text[starts[w]]`` and has ``lengths[w]`` symbols.
    """

    def __init__(self, words: Sequence[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        offsets = sizes_to_offsets(self.lengths)
        symbols = (
            np.unique(
                np.frombuffer("".join(words).encode("utf-32-le"), "<u4"),
                return_inverse=True,
            )[1]
            + 1
        )
        self.text = np.insert(symbols, offsets, DELIMITER)
        self.starts = offsets[:-1] + np.arange(1, len(words) + 1)

        cyclic_text = self.text[:-1]
        forward_sa = build_suffix_array(cyclic_text)
        reverse_sa = build_suffix_array(cyclic_text[::-1])
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(cyclic_text[forward_sa - 1]),
            RIGHT: _BurrowsWheelerTransform(cyclic_text[::-1][reverse_sa - 1]),
        }
        self._word_at_rank = np.searchsorted(self.starts, forward_sa[: len(words)])

    def empty_patterns(self, count: int) -> np.ndarray:
        """Return ``count`` empty patterns, each matching every position in the text."""
        return np.repeat([[0], [0], [len(self.text) - 1]], count, axis=1)

    def extend(
        self, patterns: np.ndarray, side: int, symbols: np.ndarray
    ) -> np.ndarray:
        """Return each pattern extended with its corresponding symbol on the given side."""
        bounds, smaller_counts = self._transforms[side].follow(
            _interval_bounds(patterns, side), symbols
        )
        extended = patterns + smaller_counts
        extended[side], extended[COUNT] = bounds[0], bounds[1] - bounds[0]
        return extended

    def neighbours(
        self, patterns: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (pattern index, adjacent symbol) pairs for the given side as parallel arrays."""
        return self._transforms[side].symbols_in(_interval_bounds(patterns, side))

    def words_of(self, patterns: np.ndarray) -> np.ndarray:
        """Return the word index for each pattern, which must match a whole word including both delimiters."""
        return self._word_at_rank[patterns[LEFT]]


def _interval_bounds(patterns: np.ndarray, side: int) -> np.ndarray:
    return np.stack((patterns[side], patterns[side] + patterns[COUNT]))
