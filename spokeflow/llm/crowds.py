"""Jaccard similarity join within dense groups: documents that all share prefix tokens, such as templated text.

Prefix filtering cannot separate these documents, so joining their postings would shuffle one row per pair
and token. Instead, each group is hash-partitioned into blocks and one task handles each pair of blocks.
It counts shared prefix tokens and verifies the candidates, both as matrix products, and emits only matches.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, greatest, least, lit, size

from spokeflow.llm.batches import offsets_to_parent_indices, unpack_lists
from spokeflow.operators.components import connected_components
from spokeflow.operators.keyed import aggregate_for_skew_join
from spokeflow.storage.scratch import settle

# A posting list is long if it has at least this many postings outside its largest component.
LONG_POSTING_LIST_THRESHOLD = 32
# Approximate number of document pairs a task can compare for the cost of one joined pair of postings.
PAIRS_PER_JOINED_ROW = 16
BLOCK_TOKENS, BLOCK_DOCUMENTS = 1 << 18, 512

_TOKEN_BATCH_SIZE = 4096


def find_dense_groups(postings: DataFrame) -> DataFrame | None:
    """Return each ``doc`` in a dense group with its ``root`` and group ID (``crowd``), or None if no posting list is long.

    Long posting lists connect documents into groups. A group is dense if comparing all pairs is cheaper than joining its postings.
    """
    long_postings = postings.filter(col("outside") >= LONG_POSTING_LIST_THRESHOLD)
    if long_postings.isEmpty():
        return None
    first_docs = aggregate_for_skew_join(
        long_postings, "token", F.min("doc").alias("first")
    )
    groups = connected_components(
        long_postings.join(first_docs, "token").select("doc", "first")
    ).toDF("doc", "crowd")
    members = long_postings.groupBy("doc", "root").agg(
        F.sum("outside").cast("double").alias("joined_rows")
    )
    members = settle(
        members.join(groups, "doc", "left").withColumn(
            "crowd", coalesce("crowd", "doc")
        )
    )
    is_dense = F.pow(count("*"), 2) / 2 < PAIRS_PER_JOINED_ROW * F.sum("joined_rows")
    dense_groups = aggregate_for_skew_join(
        members, "crowd", is_dense.alias("cheaper")
    ).filter("cheaper")
    return settle(members.join(dense_groups, "crowd").select("doc", "root", "crowd"))


def find_dense_group_links(
    dense_groups: DataFrame, token_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the links (``doc``, ``other``, ``overlap``, ``jaccard``) between different components of each dense group.

    ``token_sets`` contains each ``doc`` with its ``size``, shared ``tokens``, ``prefix`` and ``matches``.
    """
    members = dense_groups.join(
        token_sets.select("doc", "size", "tokens", "prefix", "matches"), "doc"
    )
    weight = greatest(size("tokens"), lit(BLOCK_TOKENS // BLOCK_DOCUMENTS))
    block_counts = settle(
        members.groupBy("crowd").agg(ceil(F.sum(weight) / BLOCK_TOKENS).alias("blocks"))
    )
    replicated = members.join(block_counts, "crowd").selectExpr(
        "*",
        "pmod(xxhash64(doc), blocks) AS block",
        "explode(sequence(0, blocks - 1)) AS partner",
    )
    tiles = replicated.withColumns(
        {"low": least("block", "partner"), "high": greatest("block", "partner")}
    )

    def compute_links(tile: pa.Table) -> pa.Table:
        return _compute_tile_links(tile, threshold)

    schema = "doc bigint, other bigint, overlap bigint, jaccard double"
    return tiles.groupBy("crowd", "low", "high").applyInArrow(compute_links, schema)


def _compute_tile_links(tile: pa.Table, threshold: Fraction) -> pa.Table:
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = tile.filter(block == low)
    right = tile.filter(block == high)

    def apply_pairwise(name: str, ufunc: np.ufunc) -> np.ndarray:
        return ufunc.outer(left[name].to_numpy(), right[name].to_numpy())

    candidates = _count_shared_tokens(
        left["prefix"], right["prefix"]
    ) >= apply_pairwise("matches", np.minimum)
    candidates &= apply_pairwise("root", np.not_equal) & (
        (low[0] != high[0]) | apply_pairwise("doc", np.less)
    )
    row_mask = candidates.any(axis=1)
    col_mask = candidates.any(axis=0)
    overlap = np.zeros(candidates.shape, np.int64)
    overlap[np.ix_(row_mask, col_mask)] = _count_shared_tokens(
        left["tokens"].filter(row_mask), right["tokens"].filter(col_mask)
    )
    union = apply_pairwise("size", np.add) - overlap
    is_match = candidates & (
        overlap * threshold.denominator >= union * threshold.numerator
    )
    pair_values = [
        apply_pairwise("doc", np.minimum),
        apply_pairwise("doc", np.maximum),
        overlap,
        overlap / union,
    ]
    return pa.table(
        [values[is_match] for values in pair_values],
        names=["doc", "other", "overlap", "jaccard"],
    )


def _count_shared_tokens(*token_columns: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between two columns of token lists."""
    unpacked = [unpack_lists(token_lists) for token_lists in token_columns]
    common_tokens = np.intersect1d(*(tokens for tokens, _ in unpacked))
    shared_counts = np.zeros(
        [len(token_lists) for token_lists in token_columns], np.int64
    )
    for start in range(0, len(common_tokens), _TOKEN_BATCH_SIZE):
        token_batch = common_tokens[start : start + _TOKEN_BATCH_SIZE]
        incidence_matrices = []
        for tokens, offsets in unpacked:
            indices = np.searchsorted(token_batch, tokens) % len(token_batch)
            in_batch = token_batch[indices] == tokens
            incidence_matrices.append(
                np.zeros((len(offsets) - 1, len(token_batch)), np.float32)
            )
            incidence_matrices[-1][
                offsets_to_parent_indices(offsets)[in_batch], indices[in_batch]
            ] = 1
        shared_counts += (incidence_matrices[0] @ incidence_matrices[1].T).astype(
            np.int64
        )
    return shared_counts
