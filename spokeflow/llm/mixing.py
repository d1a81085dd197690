"""Mix sources to target weights, producing shards of fixed-length token blocks.

1. Each source's documents are concatenated in pseudorandom order and split into blocks.
2. Each shard samples its block count per source from a multinomial distribution.
3. A source's draws are numbered, and a keyed permutation, rekeyed every epoch, maps each draw number
   to a block. Blocks are therefore sampled without replacement within an epoch.
4. Slots and blocks are joined on source and block number.

Sampling respects each source's quota: if a shard takes more than expected, later shards take less.
Every source therefore meets its token target exactly, however small it is. Sources stay in a
DataFrame throughout, and only global aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from spokeflow.llm.batches import GOLDEN, mix_hash64, sizes_to_offsets
from spokeflow.llm.frames import KeyedRows, column, as_utf8_text
from spokeflow.operators.ranking import add_global_row_number
from spokeflow.storage.scratch import settle, stage

# Running totals are computed within 2 ** BUCKET_BITS hash buckets to spread a large source over many tasks.
BUCKET_BITS = 12
# Maximum shards sampled by one task. Each shard group gets an even share of every source's quota.
SHARDS_PER_GROUP = 64

_FEISTEL_ROUNDS = 6
_SLOT_COLUMNS = ("shard", "slot", "source_no", "epoch", "block", "n_tokens")


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus token count, with at most ``max_epochs`` epochs per source."""

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 2048
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
            or min(self.share, self.seed) < 0
        ):
            raise ValueError(
                "epochs and sizes must be positive, and share and seed not negative"
            )


@dataclass(frozen=True)
class Mixture:
    """A planned mix. ``sources`` holds each source's size and target, and ``slots`` maps each slot to a block."""

    sources: DataFrame
    slots: DataFrame
    _docs: KeyedRows
    _tokens: Column
    _placed: DataFrame
    _block_tokens: int

    def documents(self) -> DataFrame:
        """Return the input with ``size``, ``source_size``, the source's ``target`` and ``taken`` (tokens sampled)."""
        segments = self._placed.select("doc", "source_no", inline(self._pieces()))
        used_tokens = greatest(least("length", col("n_tokens") - col("offset")), lit(0))
        usage = (
            segments.join(self.slots, ["source_no", "block"])
            .groupBy("doc")
            .agg(F.sum(used_tokens).alias("taken"))
        )
        doc_stats = (
            self._placed.select("doc", "size", "source_size", "target")
            .join(usage, "doc", "left")
            .fillna(0)
        )
        joined, result = self._docs.joined(doc_stats)
        return self._docs.released(
            joined.withColumns({name: result[name] for name in doc_stats.columns[1:]})
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks: ``shard``, ``slot``, ``source``, ``epoch`` (zero-based), ``block`` and ``tokens``.

        A block is partial only where a source ends or reaches its target. Tokens of unsampled blocks
        are shuffled with their document, but never aggregated.
        """
        doc_tokens = self._docs.rows.select(
            col(self._docs.key).alias("doc"), self._tokens.alias("tokens")
        )

        def with_tokens(segment: Column) -> Column:
            tokens = F.slice(
                "tokens",
                (segment["skipped"] + 1).cast("int"),
                segment["length"].cast("int"),
            )
            return segment.withField("tokens", tokens)

        keys = ["source_no", "block"]
        segments = doc_tokens.join(self._placed, "doc").select(
            "source_no", inline(transform(self._pieces(), with_tokens))
        )
        ordered = sort_array(collect_list(struct("offset", "tokens")))["tokens"]
        blocks = (
            segments.join(self.slots, keys, "left_semi")
            .groupBy(keys)
            .agg(flatten(ordered).alias("tokens"))
        )
        source_slots = self.slots.join(
            self.sources.select("source_no", "source"), "source_no"
        )
        tokens = F.slice("tokens", 1, col("n_tokens").cast("int")).alias("tokens")
        return source_slots.join(blocks, keys).select(
            "shard", "slot", "source", "epoch", "block", tokens
        )

    def _pieces(self) -> Column:
        """Split a document into one segment per ``block`` it overlaps.

        A segment has ``length`` tokens and starts at ``offset`` in the block and at ``skipped`` in the document.
        """
        width = self._block_tokens
        return expr(f"""
            IF(size = 0, NULL, transform(sequence(start DIV {width}, (start + size - 1) DIV {width}), block -> struct(
                block AS block,
                greatest(start - block * {width}, 0) AS offset,
                greatest(block * {width} - start, 0) AS skipped,
                least(start + size, (block + 1) * {width}) - greatest(start, block * {width}) AS length
            )))
        """)


def words_of(text_col: str = "text") -> Column:
    """Split a text column into words on ASCII whitespace."""
    return regexp_extract_all(as_utf8_text(text_col), lit(r"\S+"), 0)


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling through ``pattern``, in code point order with nulls last."""
    sources = docs.select(column(source_col).alias("source")).distinct()
    numbered = add_global_row_number(sources, [asc_nulls_last("source")], "number")
    pattern_index = ((col("number") - 1) % len(pattern)).cast("int")
    return numbered.select(
        "source", get(lit(list(pattern)), pattern_index).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> Mixture:
    """Plan a mix of the documents' ``tokens`` (an array, by default :func:`words_of`), weighted by source.

    ``weights`` has columns ``source`` and ``weight``. Multiple weights for a source are summed, and a
    source without a positive, finite weight contributes nothing. Null is treated as a regular source.
    A null or empty text has size 0, and a long text spans as many blocks as it needs. Each row is a
    separate document, even if its id is null or duplicated. The mix is deterministic for the same rows
    and seed regardless of partitioning, except that rows with equal ids and sizes may swap positions.
    Empty input gives an empty mix, and added columns overwrite existing columns of the same name.
    """
    keyed = KeyedRows.of(docs, id_col)
    tokens = words_of() if tokens is None else tokens
    doc_sizes = keyed.rows.select(
        col(keyed.key).alias("doc"),
        _origin(column(source_col)),
        zeroifnull(array_size(tokens)).cast("bigint").alias("size"),
        *_shuffle_keys(column(id_col), settings.seed),
    )
    doc_sizes = stage(doc_sizes)
    buckets = settle(_compute_bucket_offsets(doc_sizes, "origin"))

    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_origin(col("source"))).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = buckets.groupBy("origin").agg(
        F.sum("lane_size").alias("source_size")
    )
    sources = source_sizes.join(source_weights, "origin", "left").fillna(
        {"weight": 0.0}
    )
    sources = stage(
        sources.select(
            "*", "origin.source", monotonically_increasing_id().alias("source_no")
        )
    )
    sources = with_targets(sources, settings.share, settings.max_epochs)

    # Join sources to documents through the buckets to avoid skew: the large side is never keyed on source alone.
    offsets = _with_start_offsets(
        doc_sizes, buckets.join(sources, "origin"), "origin", "doc"
    )
    offsets = settle(
        offsets.select("doc", "source_no", "size", "start", "source_size", "target")
    )
    return Mixture(
        sources.drop("origin"),
        _plan_slots(sources, settings),
        keyed,
        tokens,
        offsets,
        settings.block_tokens,
    )


def with_targets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by allocating ``share`` of the total ``source_size`` in proportion to ``weight``.

    Each iteration caps the sources that exceed ``max_epochs`` and redistributes the excess to the rest.
    """
    weight = col("weight")
    limit = col("source_size").cast("double") * max_epochs
    tokens_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * tokens_per_weight > limit
        sums = [
            F.sum("source_size"),
            F.sum(when(is_capped, limit)),
            F.sum(when(~is_capped, weight)),
        ]
        n_capped, total, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped), *map(zeroifnull, sums)
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, limit)
            )
        tokens_per_weight = (share * total - capped_tokens) / uncapped_weight
        prev_n_capped = n_capped


def sample_shard_counts(
    quotas: np.ndarray, n_shards: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield each shard's block counts per source.

    Counts are multinomial draws weighted by the remaining quotas. Draws that exceed a quota are resampled.
    """
    total = int(quotas.sum())
    remaining = quotas.copy()
    for shard in range(n_shards):
        counts = np.zeros_like(remaining)
        while n_missing := len(range(shard, total, n_shards)) - counts.sum():
            sampled = np.minimum(
                rng.multinomial(n_missing, remaining / remaining.sum()), remaining
            )
            counts = counts + sampled
            remaining = remaining - sampled
        yield counts


def permute(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through its keyed permutation of ``range(size)``. Out-of-range indices are unchanged.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    permuted = indices.astype(np.uint64)
    pending = np.flatnonzero(indices < sizes)
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = permuted[pending] >> bits
        right = permuted[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = mix_hash64(key + GOLDEN)
            left, right = right, left ^ mix_hash64(right + key) & mask
        permuted[pending] = left << bits | right
        pending = pending[permuted[pending] >= sizes[pending].astype(np.uint64)]
    return permuted.astype(np.int64)


def _plan_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign a block to every shard slot.

    Draws are numbered source by source and distributed round-robin across shard groups (``deal``), so
    each group gets an even share of every source.
    """
    width = settings.block_tokens
    targets = sources.withColumn("wanted", F.round("target").cast("bigint")).filter(
        "wanted > 0"
    )
    n_blocks = f"((source_size + {width - 1}) DIV {width})"
    n_draws = expr(
        f"(wanted DIV source_size) * {n_blocks} + (wanted % source_size + {width - 1}) DIV {width} AS size"
    )
    quotas = targets.select(
        "*", n_draws, *_shuffle_keys(col("source"), settings.seed), lit(0).alias("line")
    )
    total_draws = quotas.agg(F.sum("size")).first()[0] or 0
    n_groups = total_draws // (SHARDS_PER_GROUP * settings.shard_blocks) + 1
    shards_per_group = -(-total_draws // (n_groups * settings.shard_blocks))

    def count_draws_before(group_expr: str) -> str:
        template = f"({{0}}) DIV {n_groups} * ({group_expr}) + least(({{0}}) % {n_groups}, {group_expr})"
        return f"({template.format('start + size')}) - ({template.format('start')})"

    offsets = _with_start_offsets(
        quotas, _compute_bucket_offsets(quotas, "line"), "line", "source"
    )
    exploded = offsets.selectExpr(
        "*", f"explode(sequence(start, start + least(size, {n_groups}) - 1)) AS card"
    )
    group_quotas = exploded.withColumn("deal", col("card") % n_groups).selectExpr(
        *["deal", "start", "source_no", "source_size", "wanted", "order"],
        f"{count_draws_before('deal')} AS first_draw",
        f"{count_draws_before('deal + 1')} AS end_draw",
    )

    def sample_group(group: pa.Table) -> pa.Table:
        return _sample_shard_slots(group.sort_by("start"), shards_per_group, settings)

    return settle(
        group_quotas.groupBy("deal").applyInArrow(
            sample_group, ", ".join(f"{name} bigint" for name in _SLOT_COLUMNS)
        )
    )


def _sample_shard_slots(
    group: pa.Table, n_shards: int, settings: MixSettings
) -> pa.Table:
    """Sample the slots of one shard group. A source's final partial block is not permuted and ends each epoch."""
    sources = {name: group[name].to_numpy() for name in group.column_names}
    group_id = int(sources["deal"][0])
    width = settings.block_tokens
    rng = np.random.default_rng([settings.seed, group_id])
    next_draw = sources["first_draw"]
    samples = []
    for shard, counts in enumerate(
        sample_shard_counts(sources["end_draw"] - next_draw, n_shards, rng),
        group_id * n_shards,
    ):
        source = np.repeat(np.arange(len(counts)), counts)
        draw_index = (next_draw - sizes_to_offsets(counts)[:-1])[source] + np.arange(
            len(source)
        )
        samples.append(
            np.stack(
                (
                    np.full(len(source), shard),
                    rng.permutation(len(source)),
                    source,
                    draw_index,
                )
            )
        )
        next_draw = next_draw + counts

    shard, slot, source, draw_index = np.hstack(samples)
    size = sources["source_size"][source]
    epoch, index = np.divmod(draw_index, -(-size // width))
    block = permute(
        index,
        size // width,
        mix_hash64(sources["order"][source].view(np.uint64)) + epoch.astype(np.uint64),
    )
    remaining_in_epoch = (
        np.minimum(size, sources["wanted"][source] - epoch * size) - index * width
    )
    columns = [
        shard,
        slot,
        sources["source_no"][source],
        epoch,
        block,
        np.minimum(remaining_in_epoch, width),
    ]
    return pa.table(columns, names=list(_SLOT_COLUMNS))


def _origin(source: Column) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return struct(source.alias("source")).alias("origin")


def _shuffle_keys(key: Column, seed: int) -> list[Column]:
    order = xxhash64(lit(seed), key)
    return [order.alias("order"), shiftright(order, 64 - BUCKET_BITS).alias("lane")]


def _compute_bucket_offsets(df: DataFrame, key: str) -> DataFrame:
    """Compute the total ``size`` and start offset of each hash bucket (``lane``) within each key."""
    buckets = df.groupBy(key, "lane").agg(F.sum("size").alias("lane_size"))
    running_total = F.sum("lane_size").over(Window.partitionBy(key).orderBy("lane"))
    return buckets.withColumn("lane_start", running_total - col("lane_size"))


def _with_start_offsets(
    df: DataFrame, buckets: DataFrame, key: str, tie_breaker: str
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` within each key, sorted by ``order``."""
    running_total = F.sum("size").over(
        Window.partitionBy(key, "lane").orderBy("order", "size", tie_breaker)
    )
    return df.join(buckets, [key, "lane"]).withColumn(
        "start", col("lane_start") + running_total - col("size")
    )
