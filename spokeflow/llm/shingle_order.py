"""Order each document's shingles by ascending document frequency and choose its prefix length.

Counting shingles with one row per shingle would shuffle many times the size of the corpus. Instead,
documents are hash-partitioned into blocks. Each block pre-aggregates its shingle counts, packs them
into arrays and sends them to tasks that each sum one hash range. The totals are returned in the same
order as the input shingles. A shingle that occurs in every document therefore costs one entry per block.
"""

from __future__ import annotations

import hashlib
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from spokeflow.functions.runs import find_run_starts
from spokeflow.llm.batches import (
    sizes_to_offsets,
    pack_bytes,
    pack_lists,
    release_memory,
    iter_text_slices,
    unpack_bytes,
)
from spokeflow.llm.frames import limit_arrow_batch_size, get_shuffle_partitions
from spokeflow.llm.shingles import compute_shingle_sets

BLOCK_BYTES = 6 << 20
# Cost model: verifying this many shingles of a candidate costs about as much as processing one posting.
SHINGLES_PER_POSTING = 16

# A token holds a frequency class (four per doubling) in its high bits and the shingle hash in its low 56 bits.
_CLASS_SHIFT, _CLASSES_PER_DOUBLING = 56, 4
_SET_FIELDS = "doc bigint, size bigint, tokens array<bigint>, matches bigint, typicality double, digest binary"


def build_ordered_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction, max_matches: int
) -> DataFrame:
    """Build a frequency-ordered shingle set for each input row, given a unique ``doc`` and its ``text``.

    ``size`` is the number of distinct shingles. ``tokens`` lists those shared with other documents,
    rarest first, and is empty if there are too few to reach the threshold. ``matches`` comes from
    :func:`choose_required_matches`, and ``typicality`` is the mean frequency class of the shingles.
    ``digest`` is the same for identical sets, and null if the set cannot have an exact duplicate.
    """
    spark = texts.sparkSession
    limit_arrow_batch_size(spark)
    total_bytes = texts.agg(F.sum(octet_length("text") + 16)).first()[0] or 0
    n_blocks = max(total_bytes // BLOCK_BYTES + 1, 2 * get_shuffle_partitions(spark))

    def count_block_shingles(key: tuple, docs: pa.Table) -> pa.Table:
        shingles = np.sort(_compute_shingles(docs, shingle_size)[0])
        starts = find_run_starts(shingles)
        shingles, counts = shingles[starts], np.diff(starts, append=len(shingles))
        hash_ranges = ((shingles >> 32) * n_blocks >> 32).astype(np.int64)
        offsets = np.append(find_run_starts(hash_ranges), len(hash_ranges))
        # 32 bits identify a shingle within a hash range. A rare collision only overestimates its frequency.
        packed = [
            pack_bytes(values.astype(np.uint32), offsets)
            for values in (shingles, counts)
        ]
        block = np.full(len(offsets) - 1, key[0].as_py())
        return pa.table(
            [block, hash_ranges[offsets[:-1]], *packed],
            names=["block", "hash_range", "shingles", "counts"],
        )

    def build_block_sets(docs: pa.Table, range_totals: pa.Table) -> pa.Table:
        shingles, offsets = _compute_shingles(docs, shingle_size)
        totals = unpack_bytes(
            range_totals.sort_by("hash_range")["totals"].combine_chunks()
        )[0].view(np.uint32)
        freq_classes = np.minimum(np.log2(totals) * _CLASSES_PER_DOUBLING, 127).astype(
            np.uint8
        )
        freq_classes = freq_classes[np.unique(shingles, return_inverse=True)[1]]
        return _build_set_table(
            docs["doc"], shingles, freq_classes, offsets, threshold, max_matches
        )

    blocks = texts.withColumn("block", pmod(xxhash64("doc"), lit(n_blocks)))
    partial_counts = blocks.groupBy("block").applyInArrow(
        count_block_shingles,
        "block bigint, hash_range bigint, shingles binary, counts binary",
    )
    global_counts = partial_counts.groupBy("hash_range").applyInArrow(
        _sum_shingle_counts, "block bigint, hash_range bigint, totals binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(global_counts.groupBy("block"))
        .applyInArrow(build_block_sets, _SET_FIELDS)
    )


def choose_required_matches(
    frequencies: np.ndarray, size: int, threshold: Fraction, max_matches: int
) -> int:
    """Choose how many tokens a candidate must share with a document's prefix.

    ``frequencies`` holds the frequencies of the document's shared tokens in ascending order. Requiring
    m matches extends the prefix by m - 1 tokens, which scans more postings but yields at most one
    candidate per m postings. Returns the m with the lowest estimated cost. The estimate assumes
    candidates of the same size, since the join discards tokens positioned too late to reach their required overlap.
    """
    matches = np.arange(1, min(max_matches, math.ceil(threshold * size)) + 1)
    min_overlap = math.ceil(2 * size * threshold / (1 + threshold))
    postings = np.append(0, np.cumsum(frequencies - 1))[
        np.maximum(len(frequencies) - min_overlap + matches, 0)
    ]
    candidates = np.minimum.accumulate(postings / matches)
    return int(matches[np.argmin(postings + candidates * size / SHINGLES_PER_POSTING)])


def _compute_shingles(
    docs: pa.Table, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    release_memory()
    parts = [
        compute_shingle_sets(texts, shingle_size)
        for chunk in docs["text"].chunks
        for texts in iter_text_slices(chunk)
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in parts])
    return np.concatenate([shingles for shingles, _ in parts]), sizes_to_offsets(sizes)


def _sum_shingle_counts(counted: pa.Table) -> pa.Table:
    (shingles, byte_offsets), (counts, _) = (
        unpack_bytes(counted[name].combine_chunks()) for name in ("shingles", "counts")
    )
    shingle_ids = (
        pa.array(shingles.view(np.uint32)).dictionary_encode().indices.to_numpy()
    )
    totals = np.minimum(
        np.bincount(shingle_ids, counts.view(np.uint32)), 2**32 - 1
    ).astype(np.uint32)
    return counted.select(["block", "hash_range"]).append_column(
        "totals", pack_bytes(totals[shingle_ids], byte_offsets // 4)
    )


def _build_set_table(
    doc_ids: pa.ChunkedArray,
    shingles: np.ndarray,
    freq_classes: np.ndarray,
    offsets: np.ndarray,
    threshold: Fraction,
    max_matches: int,
) -> pa.Table:
    sizes = np.diff(offsets)
    shared_counts = np.diff(sizes_to_offsets(freq_classes > 0)[offsets])
    shared_counts[
        shared_counts * threshold.denominator < sizes * threshold.numerator
    ] = 0
    tokens = [np.zeros(0, np.int64)]
    matches = np.ones(len(doc_ids), np.int64)
    digests = [None] * len(doc_ids)
    for doc_idx in np.flatnonzero(shared_counts):
        doc_slice = slice(offsets[doc_idx], offsets[doc_idx + 1])
        size = int(sizes[doc_idx])
        sorted_tokens = np.sort(
            freq_classes[doc_slice].astype(np.int64) << _CLASS_SHIFT
            | (shingles[doc_slice] >> 8).astype(np.int64)
        )
        tokens.append(sorted_tokens[size - shared_counts[doc_idx] :])
        frequencies = np.exp2((tokens[-1] >> _CLASS_SHIFT) / _CLASSES_PER_DOUBLING)
        matches[doc_idx] = choose_required_matches(
            frequencies, size, threshold, max_matches
        )
        if shared_counts[doc_idx] == size:
            digests[doc_idx] = hashlib.blake2b(
                shingles[doc_slice], digest_size=16
            ).digest()
    return pa.table(
        {
            "doc": doc_ids,
            "size": sizes,
            "tokens": pack_lists(
                np.concatenate(tokens), sizes_to_offsets(shared_counts)
            ),
            "matches": matches,
            "typicality": np.diff(sizes_to_offsets(freq_classes)[offsets])
            / np.maximum(sizes, 1),
            "digest": pa.array(digests, pa.binary()),
        }
    )
