"""Byte-level BPE with merges ordered by a hierarchical-bitmap priority queue.

Each pre-token is a linked list of symbols. Adjacent pairs found in the vocabulary are bucketed by
rank, and find-first-set on a tree of 64-bit words locates the lowest non-empty bucket. Entries
invalidated by a merge are discarded lazily when popped. The cost per merge is therefore nearly
independent of pre-token length: a 1 MB pre-token costs about as much as 1 MB of ordinary words.
"""

from __future__ import annotations

import base64
from array import array
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from spokeflow.llm.batches import (
    sizes_to_offsets,
    offsets_to_parent_indices,
    pack_bytes,
    pack_lists,
    unpack_bytes,
    unpack_lists,
)
from spokeflow.llm.frames import (
    as_binary,
    cache_per_worker,
    as_utf8_text,
    with_computed_columns,
)
from spokeflow.llm.tokenizing import SLICE_BYTES, read_vocabulary
from spokeflow.llm.words import WordCache, split_pieces

# Pre-tokenization regex for the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class RankQueue:
    """Priority queue of positions, ordered by lowest merge rank and then by leftmost position.

    Each set bit marks a non-empty bucket in ``_leaves``, a non-zero leaf word in ``_branches``, and
    a non-zero branch word in ``_root``.
    """

    def __init__(self, num_ranks: int):
        self._buckets: dict[int, list[int]] = {}
        self._leaves = [0] * ((num_ranks >> 6) + 1)
        self._branches = [0] * ((num_ranks >> 12) + 1)
        self._root = 0

    def push(self, rank: int, position: int) -> None:
        """Enqueue a position with the given rank."""
        if rank in self._buckets:
            heappush(self._buckets[rank], position)
            return
        self._buckets[rank] = [position]
        self._leaves[rank >> 6] |= 1 << (rank & 63)
        self._branches[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._root |= 1 << (rank >> 12)

    def pop(self) -> tuple[int, int] | None:
        """Remove and return the next ``(rank, position)``, or None if the queue is empty."""
        root = self._root
        if not root:
            return None
        branch_idx = (root & -root).bit_length() - 1
        branch = self._branches[branch_idx]
        leaf_idx = branch_idx << 6 | (branch & -branch).bit_length() - 1
        leaf = self._leaves[leaf_idx]
        rank = leaf_idx << 6 | (leaf & -leaf).bit_length() - 1
        bucket = self._buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self._buckets[rank]
            self._leaves[leaf_idx] = leaf = leaf & (leaf - 1)
            if not leaf:
                self._branches[branch_idx] = branch = branch & (branch - 1)
                if not branch:
                    self._root = root & (root - 1)
        return rank, position


class BytePairEncoder:
    """BPE encoder that matches ``tiktoken`` without special tokens.

    Letter classification depends on the Unicode version of the ``regex`` package.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._pattern = regex.compile(pattern)
        self._queue = RankQueue(max(ranks.values()) + 1)
        self._memo = WordCache(
            self._encode_pieces if pattern == SPLIT_PATTERN else self._encode_pre_tokens
        )

    def merge(self, pre_token: bytes) -> list[int]:
        """Apply BPE merges to a pre-token and return its token ids."""
        get_rank = self._ranks.get
        push = self._queue.push
        size = len(pre_token)
        if pre_token in self._ranks:
            return [self._ranks[pre_token]]
        next_pos = list(range(1, size + 1))
        prev_pos = list(range(-1, size))
        pair_rank = [
            get_rank(pre_token[start : start + 2]) for start in range(size - 1)
        ] + [None]
        for start, rank in enumerate(pair_rank):
            if rank is not None:
                push(rank, start)

        for rank, start in iter(self._queue.pop, None):
            if pair_rank[start] != rank:
                continue
            right_start = next_pos[start]
            next_pos[start] = end = next_pos[right_start]
            prev_pos[end] = start
            pair_rank[right_start] = None
            pair_rank[start] = rank = (
                get_rank(pre_token[start : next_pos[end]]) if end < size else None
            )
            if rank is not None:
                push(rank, start)
            if start:
                prev_start = prev_pos[start]
                pair_rank[prev_start] = rank = get_rank(pre_token[prev_start:end])
                if rank is not None:
                    push(rank, prev_start)

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[pre_token[start : next_pos[start]]])
            start = next_pos[start]
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts and return the flattened token ids and per-text offsets."""
        if self._pattern.pattern == SPLIT_PATTERN:
            data, offsets = self._memo(*split_pieces(texts))
        else:
            matches = [
                [match[0] for match in self._pattern.finditer(text)]
                for text in texts.to_pylist()
            ]
            pre_tokens = pa.array(matches, pa.list_(pa.binary())).flatten()
            data, offsets = self._memo(
                pre_tokens,
                sizes_to_offsets([len(text_matches) for text_matches in matches]),
            )
        return data.view(np.uint32), offsets // 4

    def _encode_pre_tokens(self, pre_tokens: list[bytes]) -> list[bytes]:
        return [array("I", self.merge(pre_token)).tobytes() for pre_token in pre_tokens]

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        packed_ids = []
        for piece in pieces:
            ids = array("I")
            for pre_token in self._pattern.findall(piece.decode()):
                ids.extend(self.merge(pre_token.encode()))
            packed_ids.append(ids.tobytes())
        return packed_ids


class BytePairDecoder:
    """BPE decoder that converts token ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank) for rank in range(self._unknown + 1)], pa.large_binary()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each packed id list to bytes, or to null if it is truncated or contains an unknown id."""
        data, offsets = unpack_bytes(packed_ids)
        sizes = np.diff(offsets)
        invalid = sizes % 4 != 0
        if invalid.any():
            data = data[~invalid[offsets_to_parent_indices(offsets)]]
            offsets = sizes_to_offsets(sizes * ~invalid)
        tokens = self._tokens.take(np.minimum(data.view("<u4"), self._unknown))
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        invalid[np.searchsorted(offsets // 4, unknown_indices, "right") - 1] = True
        text, token_offsets = unpack_bytes(tokens)
        return pack_bytes(text, token_offsets[offsets // 4]).take(
            pa.array(np.arange(len(packed_ids)), mask=invalid)
        )


def parse_ranks(vocabulary_text: str) -> dict[bytes, int]:
    """Parse a vocabulary with one base64 token and its rank per line. All 256 single bytes must have a rank."""
    fields = (line.split() for line in vocabulary_text.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in fields}
    if any(bytes([code]) not in ranks for code in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    return ranks


def encode_texts(
    docs: DataFrame,
    vocabulary: str,
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
) -> DataFrame:
    """Add ``packed_ids`` (little-endian unsigned 32-bit integers) and ``n_tokens``.

    Null and empty texts produce no ids. Each row is encoded independently and without truncation,
    and the leftmost pair merges first when ranks tie. Empty input produces empty output, and existing
    columns with the same names are overwritten.
    """
    spark = docs.sparkSession
    encoder = cache_per_worker(
        spark, BytePairEncoder, parse_ranks(read_vocabulary(spark, vocabulary)), pattern
    )

    def encode(texts: pa.Array) -> list:
        ids, offsets = encoder().encode(texts)
        return [pack_bytes(ids.astype("<u4", copy=False), offsets), np.diff(offsets)]

    return with_computed_columns(
        docs,
        as_utf8_text(text_col),
        "packed_ids binary, n_tokens bigint",
        encode,
        SLICE_BYTES,
    )


def decode_ids(
    df: DataFrame, vocabulary: str, ids_col: str = "packed_ids"
) -> DataFrame:
    """Decode packed token ids into a binary ``decoded`` column.

    Null input decodes to empty bytes. A list that is truncated or contains an unknown id decodes to null.
    """
    spark = df.sparkSession
    decoder = cache_per_worker(
        spark, BytePairDecoder, parse_ranks(read_vocabulary(spark, vocabulary))
    )
    return with_computed_columns(
        df,
        as_binary(ids_col),
        "decoded binary",
        lambda batch: [decoder().decode(batch)],
    )


def unpack_token_ids(packed_ids: Column | str) -> Column:
    """Unpack binary token ids into an integer array."""

    def convert(batch: pa.Array) -> pa.Array:
        data, offsets = unpack_bytes(batch)
        return pack_lists(data.view("<i4"), offsets // 4)

    return arrow_udf(convert, "array<int>")(packed_ids)


def packed(token_ids: Column | str) -> Column:
    """Pack an integer array of token ids into binary."""

    def convert(lists: pa.Array) -> pa.Array:
        ids, offsets = unpack_lists(lists)
        return pack_bytes(ids.astype("<u4"), offsets)

    return arrow_udf(convert, "binary")(token_ids)
