"""Word tokenization and caching of per-word computations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from spokeflow.llm.batches import sizes_to_offsets, pack_bytes, unpack_bytes

TRAILING_PUNCTUATION = b".,;:!?#$%&*"
# UTF-8 lead bytes of all non-ASCII whitespace characters.
UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_LETTER, _MARK, _VISIBLE, _SOLID = 1, 2, 4, 8
_BYTE_CLASSES = bytes(
    _LETTER * bytes([code]).isalpha()
    + _MARK * (code in TRAILING_PUNCTUATION)
    + _VISIBLE * (0x20 < code < 0x7F)
    + _SOLID * (code > 0x20 and code not in UNICODE_SPACE_LEAD_BYTES)
    for code in range(256)
)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 4)


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end of each whitespace-delimited word, and the word offsets of each text."""
    non_space = np.concatenate(([False], ~is_space(data), [False]))
    is_boundary = non_space[1:] != non_space[:-1]
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & non_space[1:])
    return (
        starts,
        np.flatnonzero(is_boundary & non_space[:-1]),
        np.searchsorted(starts, offsets),
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat binary array of words and the word offsets of each text."""
    data, offsets = unpack_bytes(texts)
    starts, ends, word_offsets = find_word_bounds(data, offsets)
    return (
        pack_bytes(data.compress(~is_space(data)), sizes_to_offsets(ends - starts)),
        word_offsets,
    )


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split like :func:`split_words`, but losslessly and only at boundaries shared by common pre-tokenizers.

    Splits occur before a word's leading space, between a letter and trailing punctuation, and
    after a single line feed.
    """
    data, offsets = unpack_bytes(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    is_letter, is_punct, is_visible, non_space = (
        classes & bit != 0 for bit in (_LETTER, _MARK, _VISIBLE, _SOLID)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] |= (data[:-1] == 0x20) & non_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_punct[1:]
    is_boundary[2:-1] |= is_visible[:-2] & (data[1:-1] == 0x0A) & non_space[2:]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return pack_bytes(data, boundaries), np.searchsorted(boundaries, offsets)


class WordCache:
    """A bounded cache for an expensive function that maps words to bytes."""

    def __init__(
        self,
        encode_fn: Callable[[list[bytes]], Sequence[bytes]],
        capacity: int = 600_000,
    ):
        self._translate = encode_fn
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def __call__(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the results for all words, concatenated in order, and the byte offsets of each text."""
        encoded = words.dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        results = list(map(self._known.get, unique_words))
        miss_indices = [i for i, result in enumerate(results) if result is None]
        for i, result in zip(
            miss_indices, self._translate(unique_words[miss_indices].tolist())
        ):
            results[i] = self._known[unique_words[i]] = result
        # Frequent words tend to appear early, so evict the newest entries first (LIFO).
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - self._capacity * 4 // 5):
                self._known.popitem()
        data, offsets = unpack_bytes(
            pa.array(results, pa.large_binary()).take(encoded.indices)
        )
        return data, offsets[word_offsets]
