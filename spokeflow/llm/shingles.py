"""Word shingles as 64-bit hashes."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeflow.functions.runs import find_run_starts
from spokeflow.llm.batches import (
    GOLDEN,
    MIX_1,
    sliding_uint64_words,
    mix_hash64,
    sizes_to_offsets,
    offsets_to_parent_indices,
    unpack_bytes,
)
from spokeflow.llm.words import find_word_bounds


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct hashes of ``shingle_size``-word shingles, and the per-text offsets.

    Only A-Z are lowercased. A text with fewer words yields one shingle, and a text with no words yields none.
    """
    data, offsets = unpack_bytes(pc.ascii_lower(texts))
    starts, ends, word_offsets = find_word_bounds(data, offsets)
    word_counts = np.diff(word_offsets)
    padding = np.where(word_counts > 0, np.maximum(shingle_size - word_counts, 0), 0)
    word_hashes = np.insert(
        _hash_words(data, starts, ends), word_offsets[1:].repeat(padding), 0
    )
    text_indices = offsets_to_parent_indices(sizes_to_offsets(word_counts + padding))

    n_windows = max(len(word_hashes) - shingle_size + 1, 0)
    shingles = np.zeros(n_windows, np.uint64)
    for shift in range(shingle_size):
        shingles = shingles * MIX_1 + word_hashes[shift : shift + n_windows]
    within_text = text_indices[:n_windows] == text_indices[shingle_size - 1 :]
    shingles = mix_hash64(shingles[within_text])
    text_indices = text_indices[:n_windows][within_text]

    for start, end in itertools.pairwise(
        np.searchsorted(text_indices, np.arange(len(texts) + 1))
    ):
        shingles[start:end].sort()
    distinct_indices = find_run_starts(text_indices, shingles)
    return shingles[distinct_indices], np.searchsorted(
        text_indices[distinct_indices], np.arange(len(texts) + 1)
    )


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing its 8-byte chunks, each mixed with its distance from the end of the word."""
    chunk_offsets = sizes_to_offsets((ends - starts + 7) >> 3)
    word_indices = offsets_to_parent_indices(chunk_offsets)
    positions = (starts - 8 * chunk_offsets[:-1])[word_indices] + 8 * np.arange(
        len(word_indices)
    )
    remaining_bytes = (ends[word_indices] - positions).astype(np.uint64)
    chunks = sliding_uint64_words(data)[positions] << (
        64 - 8 * np.minimum(remaining_bytes, 8)
    )
    return np.add.reduceat(
        mix_hash64(chunks + remaining_bytes * GOLDEN), chunk_offsets[:-1]
    )
