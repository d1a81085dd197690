"""Length-based sequence batching, with bucket boundaries chosen to minimize padding."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from spokeflow.functions.constants import nested_literal
from spokeflow.llm.batches import sizes_to_offsets
from spokeflow.llm.frames import column
from spokeflow.operators.ranking import add_global_row_number
from spokeflow.storage.scratch import stage


class Bucket(NamedTuple):
    """A bucket's padded length and sequence count."""

    length: int
    sequences: int


def find_optimal_buckets(histogram: Mapping[int, int], buckets: int) -> list[Bucket]:
    """Split a length histogram into at most ``buckets`` ranges, minimizing the total padded size.

    Uses dynamic programming: ``cost[end]`` is the minimum padded size of the ``end`` shortest lengths
    with the buckets used so far. Ties go to the lower boundary.
    """
    lengths = sorted(histogram)
    cum_counts = sizes_to_offsets([histogram[length] for length in lengths])
    cost = np.array([0, *lengths]) * cum_counts
    backpointers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_cost = cost.copy()
        starts = np.zeros(len(cost), np.int64)
        for end, length in enumerate(lengths, 1):
            # The optimal start is non-decreasing in end, so resume the search from the previous one.
            min_start = starts[end - 1]
            split_costs = cost[min_start:end] + length * (
                cum_counts[end] - cum_counts[min_start:end]
            )
            starts[end], next_cost[end] = (
                min_start + split_costs.argmin(),
                split_costs.min(),
            )
        cost = next_cost
        backpointers.append(starts)

    optimal_buckets, end = [], len(lengths)
    while end:
        start = backpointers.pop()[end] if backpointers else 0
        optimal_buckets.append(
            Bucket(lengths[end - 1], int(cum_counts[end] - cum_counts[start]))
        )
        end = start
    return optimal_buckets[::-1]


def plan_batches(
    docs: DataFrame,
    buckets: int = 16,
    max_length: int = 8192,
    token_budget: int = 65536,
    seed: int = 0,
    id_col: str = "doc_id",
    length_col: str = "n_tokens",
) -> DataFrame:
    """Assign every document to batches whose padded size is at most ``token_budget``.

    Returns one row per sequence: ``doc_id``, ``token_start`` and ``n_tokens`` (its span within the
    document), ``bucket``, ``padded_length``, ``batch_id`` and ``slot``. Other columns are dropped.
    Batch ids are consecutive from 0, and only the last batch in a bucket can be partial.

    Documents longer than ``max_length`` are split into multiple sequences, so no tokens are lost and
    the histogram has at most ``max_length`` + 1 entries. Null or negative lengths are treated as 0;
    these documents still get a slot, as do duplicate rows and null ids. Order within a bucket is
    randomized by ``seed`` and is independent of partitioning. Empty input gives an empty plan.
    """
    _validate_limits(buckets, max_length, token_budget)
    total_tokens = greatest(column(length_col).cast("bigint"), lit(0))
    sequences = (
        docs.select(column(id_col).alias("doc_id"), total_tokens.alias("total"))
        .withColumn("token_start", explode(_sequence_starts(col("total"), max_length)))
        .withColumn(
            "n_tokens", least(col("total") - col("token_start"), lit(max_length))
        )
    )
    return _assign_batches(stage(sequences.drop("total")), buckets, token_budget, seed)


def pack_tokens(
    docs: DataFrame,
    buckets: int = 16,
    max_length: int = 8192,
    token_budget: int = 65536,
    seed: int = 0,
    id_col: str = "doc_id",
    token_ids_col: str = "token_ids",
) -> DataFrame:
    """Return the :func:`plan_batches` rows with each sequence's ``token_ids`` attached, ready for training.

    Tokens are joined on a surrogate key, so ids may be null or duplicated. Null token arrays are treated as empty.
    """
    _validate_limits(buckets, max_length, token_budget)

    def slice_tokens(start: Column) -> Column:
        tokens = F.slice("ids", start + 1, lit(max_length))
        return struct(
            start.cast("bigint").alias("token_start"), tokens.alias("token_ids")
        )

    doc_tokens = docs.select(
        column(id_col).alias("doc_id"),
        coalesce(column(token_ids_col), array()).alias("ids"),
    )
    chunks = doc_tokens.select(
        "doc_id",
        inline(transform(_sequence_starts(size("ids"), max_length), slice_tokens)),
    )
    new_columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "sequence": monotonically_increasing_id(),
    }
    sequences = stage(chunks.withColumns(new_columns))
    plan = _assign_batches(sequences.drop("token_ids"), buckets, token_budget, seed)
    return (
        plan.hint("shuffle_hash")
        .join(sequences.select("sequence", "token_ids"), "sequence")
        .drop("sequence")
    )


def collate_batches(packed: DataFrame, pad_id: int = 0) -> DataFrame:
    """Collate :func:`pack_tokens` rows into ``batch_id``, ``doc_ids``, ``lengths`` and a padded ``input_ids`` matrix."""
    padding = array_repeat(
        lit(pad_id), (col("padded_length") - col("n_tokens")).cast("int")
    )
    row = struct(
        "slot", "doc_id", "n_tokens", concat("token_ids", padding).alias("ids")
    )
    return (
        packed.groupBy("batch_id")
        .agg(sort_array(collect_list(row)).alias("rows"))
        .selectExpr(
            "batch_id",
            "rows.doc_id AS doc_ids",
            "rows.n_tokens AS lengths",
            "rows.ids AS input_ids",
        )
    )


def _validate_limits(buckets: int, max_length: int, token_budget: int) -> None:
    if buckets < 1 or not 1 <= max_length <= token_budget:
        raise ValueError(
            "need at least one bucket, and 1 <= max_length <= token_budget"
        )


def _sequence_starts(total_tokens: Column, max_length: int) -> Column:
    return sequence(lit(0), greatest(total_tokens - 1, lit(0)), lit(max_length))


def _assign_batches(
    sequences: DataFrame, buckets: int, token_budget: int, seed: int
) -> DataFrame:
    optimal_buckets = find_optimal_buckets(
        dict(sequences.groupBy("n_tokens").count().collect()), buckets
    )

    lengths = np.array([bucket.length for bucket in optimal_buckets], np.int64)
    bucket_sizes = np.array([bucket.sequences for bucket in optimal_buckets], np.int64)
    batch_size = token_budget // np.maximum(lengths, 1)
    sequence_offset, batch_offset = sizes_to_offsets(bucket_sizes), sizes_to_offsets(
        -(-bucket_sizes // batch_size)
    )
    padded_length, batch_size, sequence_offset, batch_offset = (
        get(nested_literal(values.tolist(), "array<bigint>"), "bucket")
        for values in (lengths, batch_size, sequence_offset, batch_offset)
    )

    bucket = size(
        F.filter(
            nested_literal(lengths.tolist(), "array<bigint>"),
            lambda length: length < col("n_tokens"),
        )
    )
    sort_keys = [
        "bucket",
        xxhash64(lit(seed), "doc_id", "token_start", "n_tokens"),
        "doc_id",
        "token_start",
    ]
    numbered_df = add_global_row_number(
        sequences.withColumn("bucket", bucket), sort_keys, "number"
    )
    index_in_bucket = col("number") - 1 - sequence_offset
    return numbered_df.select(
        *sequences.columns,
        "bucket",
        padded_length.alias("padded_length"),
        (batch_offset + call_function("div", index_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (index_in_bucket % batch_size).cast("int").alias("slot"),
    )
