"""Pre-filter a large table by the keys of a batch before any shuffle.

The batch's keys are stored in a split-block Bloom filter: a key's hash selects a block of eight
words and one bit in each word. The blocks are built with a regular aggregation, and a membership
test is a single broadcast join lookup, so the scan stays in whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, floor, lit, pmod, xxhash64

from spokeflow.storage.scratch import stage

# 32 bits per key give a false positive rate of about 1 in 60,000.
BLOCK_WORDS, KEYS_PER_BLOCK = 8, 16
# One broadcast holds 64 MiB, enough for 16 million keys. Larger filters are split into chunks, with one scan each.
MAX_BROADCAST_BLOCKS = 2**20
MAX_SCANS = 16


def bloom_filter_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str], batch_row_count: int
) -> DataFrame:
    """Return the ``key`` columns of the stored rows that match the batch, plus a few false positives.

    The key types must match on both sides. If the batch would need more than ``MAX_SCANS``
    scans, a direct join is cheaper, so all stored keys are returned.
    """
    n_blocks = batch_row_count // KEYS_PER_BLOCK + 1
    if n_blocks > MAX_SCANS * MAX_BROADCAST_BLOCKS:
        return stored.select(*key)
    masks = [
        f"shiftleft(1L, int(shiftright(bits, {6 * word}) & 63))"
        for word in range(BLOCK_WORDS)
    ]
    words = [expr(f"bit_or({mask}) AS word_{word}") for word, mask in enumerate(masks)]
    blocks = (
        _hash_keys(batch, key, n_blocks)
        .groupBy(col("block").alias("filled_block"))
        .agg(*words)
    )
    join_conditions = [
        "block = filled_block",
        *(f"(word_{word} & {mask}) != 0" for word, mask in enumerate(masks)),
    ]

    def probe_filter(chunk: DataFrame) -> DataFrame:
        candidates = _hash_keys(stored, key, n_blocks).join(
            broadcast(chunk), expr(" AND ".join(join_conditions)), "left_semi"
        )
        return candidates.select(*key)

    if n_blocks <= MAX_BROADCAST_BLOCKS:
        return probe_filter(blocks)
    blocks, chunk_id = stage(blocks), floor(col("filled_block") / MAX_BROADCAST_BLOCKS)
    # Materialize each scan so that executors need only one chunk of the filter at a time.
    scans = [
        stage(probe_filter(blocks.filter(chunk_id == i)))
        for i in range(-(-n_blocks // MAX_BROADCAST_BLOCKS))
    ]
    return reduce(DataFrame.union, scans)


def _hash_keys(rows: DataFrame, key: Sequence[str], n_blocks: int) -> DataFrame:
    key_hash = xxhash64(*key)
    return rows.select(
        *key,
        pmod(key_hash, lit(n_blocks)).alias("block"),
        xxhash64(key_hash).alias("bits"),
    )
