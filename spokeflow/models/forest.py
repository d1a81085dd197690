"""Random forest regression, trained level by level from distributed histograms (Panda et al., VLDB 2009).

Rows are binned once and staged in shared storage. Each pass then splits one level of every tree:
tasks aggregate their rows by node and bin, the partial histograms are shuffled by tree, and only the
updated trees are collected. Spark ML's forest sends all bins of all nodes from every task and needs
many passes for a deep level. Most bins of a deep node are empty, so only non-empty bins are shuffled here.

Rows with similar bins are colocated, so each block touches few nodes. On large inputs, a pass aggregates
only the smaller child of each split and derives the sibling's histogram by subtraction from the parent's.

Bootstrap weights are derived from a hash of the row key. With integer targets, the forest is therefore
unaffected by partitioning and task retries, and losing an executor costs at most one pass.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, covar_pop, lit, try_divide, var_pop, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from spokeflow.errors import InsufficientDataError
from spokeflow.models.arrays import (
    POISSON_CDF_THRESHOLDS,
    as_matrix,
    downcast_to_int,
    sample_poisson,
)
from spokeflow.models.binning import Bins
from spokeflow.models.routing import NO_CUT, TreeRoutes, RowBitsets
from spokeflow.storage.scratch import scratch_scope, stage

Batches = Iterable[pa.RecordBatch]

# Every task receives all trees, at 16 bytes per node, and holds the histograms for one level of one tree.
MAX_NODES, MAX_DEPTH, MAX_BINS = 2**24, 15, 256
# Several tasks read each block, each handling a share of the trees, so few or skewed blocks still use all cores.
MIN_BLOCKS, MIN_SHARES, MAX_SHARES = 2, 3, 32
# Chunk size for tree traversal. Block-sized working arrays would not fit in the CPU cache.
ROWS_PER_STEP = 2**16

TREE_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "drawn": pa.int64(),
        "first_open": pa.int32(),
        "left": pa.list_(pa.int32()),
        "feature": pa.list_(pa.int16()),
        "cut": pa.list_(pa.int16()),
        "value": pa.list_(pa.float64()),
    }
)
HISTOGRAM_SCHEMA = pa.schema(
    {
        "tree": pa.int32(),
        "cells": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int64()),
        "sums": pa.list_(pa.float64()),
    }
)
BINNED_ROW_SCHEMA = pa.schema(
    {"key": pa.int64(), "target": pa.float64(), "bins": pa.list_(pa.int16())}
)
# Rows and histograms are passed as serialized Arrow batches, which Spark copies without converting each value.
SERIALIZED_SCHEMA = pa.schema({"tree": pa.int32(), "packed": pa.binary()})
# A tree, the larger child of each new split (``heirs``), and the serialized parent histograms.
TREE_STATE_SCHEMA = pa.schema(
    [*TREE_SCHEMA, ("heirs", pa.list_(pa.int32())), SERIALIZED_SCHEMA.field("packed")]
)


@dataclass(frozen=True)
class ForestSettings:
    """Forest hyperparameters. ``rows_per_block`` is the aggregation batch size and does not affect the result."""

    trees: int = 200
    max_depth: int = 12
    seed: int = 0
    max_bins: int = 128
    rows_per_block: int = 2**19

    def __post_init__(self) -> None:
        if not (
            1 <= self.max_depth <= MAX_DEPTH
            and 2 <= self.max_bins <= MAX_BINS
            and self.rows_per_block > 0
        ):
            raise ValueError(
                f"need a depth from 1 to {MAX_DEPTH}, 2 to {MAX_BINS} bins, and rows in a block"
            )
        max_trees = MAX_NODES // 2 ** (self.max_depth + 1)
        if not 1 <= self.trees <= max_trees:
            raise ValueError(
                f"a forest of depth {self.max_depth} can have 1 to {max_trees} trees"
            )


class Tree(NamedTuple):
    """A tree's nodes in level order, with its bootstrap sample size (``drawn``).

    A row moves to node ``left`` if its bin for ``feature`` is at most ``cut``, and to ``left + 1``
    otherwise. Leaves point to themselves. Nodes from ``first_open`` onward are open: not yet evaluated for a split.
    """

    tree: int
    drawn: int
    first_open: int
    left: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def at(cls, trees: pa.Table, index: int) -> Tree:
        """Read the tree at the given row index of an Arrow table."""
        scalars = [trees[name][index] for name in cls._fields]
        return cls(
            *[
                (
                    scalar.values.to_numpy()
                    if pa.types.is_list(scalar.type)
                    else scalar.as_py()
                )
                for scalar in scalars
            ]
        )

    @property
    def open_nodes(self) -> int:
        """The number of nodes that the next pass can split."""
        return len(self.left) - self.first_open

    def routes(self) -> TreeRoutes:
        """Build the routing table used to traverse this tree."""
        return TreeRoutes(self.left, self.feature, self.cut)


def train_forest(
    rows: DataFrame,
    bins: Bins,
    target_col: str,
    key_cols: Sequence[str],
    settings: ForestSettings,
) -> pa.Table:
    """Train a forest and return one row per tree. Each tree bootstraps all rows; each split considers all features."""
    feature_cols = [f"input_{i}" for i in range(len(bins.edges))]
    numeric_cols = [F.col(name).cast("double") for name in (target_col, *bins.edges)]
    training_df = rows.select(
        xxhash64(lit(settings.seed), *key_cols), *numeric_cols
    ).toDF("key", "target", *feature_cols)
    variance_exprs = [
        try_divide(covar_pop(name, "target") ** 2, var_pop(name))
        for name in feature_cols
    ]
    row_count, *explained_variances = training_df.agg(
        count("*"), *variance_exprs
    ).first()
    if not row_count:
        raise InsufficientDataError("no rows to grow a forest on")
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(row_count / settings.rows_per_block), MIN_BLOCKS)
    num_shares = min(
        max(math.ceil(parallelism / num_blocks), MIN_SHARES), settings.trees, MAX_SHARES
    )
    root = {
        "drawn": 0,
        "first_open": 0,
        "left": [0],
        "feature": [0],
        "cut": [NO_CUT],
        "value": [0.0],
    }
    trees = pa.Table.from_pylist(
        [root | {"tree": tree_id} for tree_id in range(settings.trees)], TREE_SCHEMA
    )
    # Trees split most often on the features that best explain the target, so partition and sort by those first.
    order = np.argsort(-np.array(explained_variances, np.float64))
    with scratch_scope():
        partitioned_df = training_df.repartitionByRange(
            num_blocks, *[feature_cols[i] for i in order], "key"
        )
        bin_partition = partial(
            _bin_and_serialize_rows, bins, order, 2 * settings.rows_per_block
        )
        binned_df = stage(
            partitioned_df.mapInArrow(bin_partition, "key bigint, packed binary")
        )
        # Bootstrap samples of a small input could be empty, so every tree includes the row with the minimum key.
        min_key = binned_df.agg(F.min("key")).first()[0]
        replicated_df = reduce(
            DataFrame.union,
            [binned_df.withColumn("share", lit(share)) for share in range(num_shares)],
        )
        larger_children = parent_histograms_df = None
        for depth in range(settings.max_depth):
            level_pass = _LevelPass(
                trees,
                depth,
                bins,
                num_shares,
                settings.rows_per_block,
                min_key,
                larger_children,
            )
            histograms_df = replicated_df.mapInArrow(
                level_pass.packed_histograms, from_arrow_schema(SERIALIZED_SCHEMA)
            )
            histograms_df = (
                histograms_df
                if parent_histograms_df is None
                else histograms_df.union(parent_histograms_df)
            )
            by_tree_df = histograms_df.repartitionById(
                min(settings.trees, parallelism), "tree"
            ).sortWithinPartitions("tree")
            # On smaller inputs, staging the parent histograms costs more than histogram subtraction saves.
            use_subtraction = (
                row_count > settings.rows_per_block and depth + 1 < settings.max_depth
            )
            state_df = by_tree_df.mapInArrow(
                partial(level_pass.grown, use_subtraction),
                from_arrow_schema(TREE_STATE_SCHEMA),
            )
            state_df = stage(state_df) if use_subtraction else state_df
            state_table = state_df.drop("packed").toArrow().sort_by("tree")
            trees = state_table.select(TREE_SCHEMA.names)
            larger_children, parent_histograms_df = (
                (state_table["heirs"], state_df.select(*SERIALIZED_SCHEMA.names))
                if use_subtraction
                else (None, None)
            )
            if not any(Tree.at(trees, i).open_nodes for i in range(len(trees))):
                break
    return trees


def predict_forest(trees: pa.Table, binned: np.ndarray, depth: int) -> np.ndarray:
    """Return the mean prediction across all trees for each binned row."""
    tree_iter = (Tree.at(trees, i) for i in range(len(trees)))
    roots = np.zeros(len(binned), np.int64)
    return sum(
        tree.value.take(tree.routes().follow(binned, roots, depth))
        for tree in tree_iter
    ) / len(trees)


@dataclass(frozen=True)
class _LevelPass:
    """The map and reduce stages for one tree level. Each histogram cell is an (open node, bin) pair.

    ``heirs`` lists each tree's open nodes that skip aggregation because their histograms are derived by subtraction.
    """

    trees: pa.Table
    depth: int
    bins: Bins
    shares: int
    rows_per_block: int
    sure_key: int
    heirs: pa.ChunkedArray | None = None

    def packed_histograms(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Deserialize the rows, run :meth:`histograms` and serialize the results."""
        row_batches = _deserialize_batches(batches, "share")
        for histogram in self.histograms(
            rows.append_column("share", pa.repeat(share, len(rows)))
            for share, rows in row_batches
        ):
            tree_ids, *list_cols = histogram.columns
            yield _to_single_row_batch(
                (
                    tree_ids[0].as_py(),
                    _serialize_histogram(*[col.values.to_numpy() for col in list_cols]),
                ),
                SERIALIZED_SCHEMA,
            )

    def histograms(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield a sparse histogram per block and tree: the count and target sum of the sampled rows in each cell."""
        for block in _blocks(batches, self.rows_per_block):
            shares = block["share"].unique().to_pylist()
            for share in shares:
                rows = (
                    block.filter(block["share"].to_numpy() == share)
                    if len(shares) > 1
                    else block
                )
                keys, binned = rows["key"].to_numpy(), as_matrix(rows["bins"])
                accumulator = _HistogramAccumulator(
                    rows["target"].to_numpy(), 2**self.depth * self.bins.count
                )
                slices = [
                    slice(start, start + ROWS_PER_STEP)
                    for start in range(0, len(keys), ROWS_PER_STEP)
                ]
                chunks = [
                    (
                        keys[span],
                        accumulator.units[span],
                        RowBitsets(binned[span], self.bins.offsets),
                    )
                    for span in slices
                ]
                for tree_id in range(share, len(self.trees), self.shares):
                    yield self._histogram(
                        Tree.at(self.trees, tree_id), chunks, accumulator
                    )

    def grown(
        self, emit_parent_histograms: bool, batches: Batches
    ) -> Iterator[pa.RecordBatch]:
        """Merge serialized histograms incrementally and grow each tree by one level. Input must be sorted by tree."""
        for tree_id, tree_histograms in itertools.groupby(
            _deserialize_batches(batches, "tree"), lambda item: item[0]
        ):
            tree = Tree.at(self.trees, tree_id)
            larger_children = self._heirs(tree_id)
            counts, sums = totals = np.zeros((2, tree.open_nodes, self.bins.count))
            for _, histogram in tree_histograms:
                cells = histogram["gaps"].to_numpy().cumsum(dtype=np.int64)
                np.add.at(
                    counts.ravel(),
                    cells,
                    histogram["counts"].to_numpy().astype(np.float64),
                )
                np.add.at(
                    sums.ravel(), cells, histogram["sums"].to_numpy().astype(np.float64)
                )
            totals[:, larger_children] -= totals[:, larger_children ^ 1]
            # With fractional targets, subtraction can leave a rounding error in an empty cell.
            sums[counts == 0] = 0
            tree, parents, larger_children = _split_nodes(
                tree,
                *(totals.copy() if emit_parent_histograms else totals),
                self.bins.offsets,
            )
            parent_histograms = (
                _serialize_parent_histograms(
                    counts[parents], sums[parents], larger_children
                )
                if emit_parent_histograms
                else b""
            )
            yield _to_single_row_batch(
                (*tree, larger_children, parent_histograms), TREE_STATE_SCHEMA
            )

    def _heirs(self, tree_id: int) -> np.ndarray:
        return (
            np.zeros(0, np.int32)
            if self.heirs is None
            else self.heirs[tree_id].values.to_numpy()
        )

    def _histogram(
        self, tree: Tree, chunks: Sequence[tuple], accumulator: _HistogramAccumulator
    ) -> pa.RecordBatch:
        routes, num_bins = tree.routes(), self.bins.count
        node_mask = np.arange(len(tree.left)) >= tree.first_open
        node_mask[tree.first_open + self._heirs(tree.tree)] = False
        for keys, units, bitsets in chunks:
            rows, nodes = bitsets.reaching(routes, self.depth, node_mask)
            if not len(rows):
                continue
            keys = keys.take(rows, mode="wrap")
            weights = np.maximum(sample_poisson(keys, tree.tree), keys == self.sure_key)
            sampled = np.flatnonzero(weights > 0)
            rows, nodes, weights = (
                values.take(sampled, mode="wrap") for values in (rows, nodes, weights)
            )
            cell_offsets = (nodes - tree.first_open) * num_bins
            increments = units.take(rows, mode="wrap") * weights
            for feature_bins in bitsets.binned.take(rows, axis=0, mode="wrap").T:
                np.add.at(accumulator.totals, cell_offsets + feature_bins, increments)
        return _to_single_row_batch(
            (tree.tree, *accumulator.emptied(tree.open_nodes * num_bins)),
            HISTOGRAM_SCHEMA,
        )


class _HistogramAccumulator:
    """A histogram buffer that packs each cell's count and target sum into one value, so one addition updates both.

    Integer targets that are small enough use an integer with the count in its low bits. Others use a complex number.
    """

    def __init__(self, targets: np.ndarray, cells: int):
        self.count_bits = (len(targets) * len(POISSON_CDF_THRESHOLDS)).bit_length()
        self.whole = (
            np.abs(targets).max() < 2 ** (62 - 2 * self.count_bits)
            and (targets == np.rint(targets)).all()
        )
        self.units = 1 + (
            targets.astype(np.int64) << self.count_bits if self.whole else targets * 1j
        )
        self.totals = np.zeros(cells, self.units.dtype)

    def emptied(self, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices, counts and sums of the non-empty cells among the first ``cells``, and reset them."""
        nonempty_cells = np.flatnonzero(self.totals[:cells] != 0)
        packed = self.totals[nonempty_cells]
        self.totals[nonempty_cells] = 0
        if self.whole:
            return (
                nonempty_cells,
                packed & 2**self.count_bits - 1,
                (packed >> self.count_bits).astype(np.float64),
            )
        return nonempty_cells, packed.real, packed.imag


def _split_nodes(
    tree: Tree, counts: np.ndarray, sums: np.ndarray, offsets: np.ndarray
) -> tuple[Tree, np.ndarray, np.ndarray]:
    """Split each open node to minimize squared error. Ties use the first split; nodes with no gain stay leaves.

    Return the updated tree, the split nodes' indices among the open nodes, and their larger children's indices
    among the new nodes.
    """
    for start, end in itertools.pairwise(offsets):
        for stats in (counts, sums):
            stats[:, start:end] = stats[:, start:end].cumsum(axis=1)
    node_counts = counts[:, -1:]
    node_sums = sums[:, -1:]
    gains = np.square(sums * node_counts - node_sums * counts) / np.maximum(
        counts * (node_counts - counts), 1
    )
    gains[counts == node_counts] = 0
    split_indices = np.flatnonzero(gains.max(axis=1) > 0)
    split_bins = gains.argmax(axis=1)[split_indices]

    def get_child_totals(stats: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                stats[split_indices, split_bins],
                stats[split_indices, -1] - stats[split_indices, split_bins],
            ]
        ).ravel()

    num_nodes = len(tree.left)
    parents = tree.first_open + split_indices
    children = np.arange(num_nodes, num_nodes + 2 * len(split_indices))
    left = np.append(tree.left, children)
    value = np.append(tree.value, get_child_totals(sums) / get_child_totals(counts))
    feature = np.append(tree.feature, np.zeros_like(children))
    cut = np.append(tree.cut, np.full_like(children, NO_CUT))
    left[parents], feature[parents], cut[parents] = (
        children[::2],
        np.searchsorted(offsets, split_bins, "right") - 1,
        split_bins,
    )
    value[tree.first_open : num_nodes] = (node_sums / node_counts).ravel()
    larger_children = (
        children[::2]
        - num_nodes
        + get_child_totals(counts).reshape(-1, 2).argmax(axis=1)
    )
    return (
        Tree(
            tree.tree,
            tree.drawn or int(node_counts.sum()),
            num_nodes,
            left,
            feature,
            cut,
            value,
        ),
        split_indices,
        larger_children,
    )


def _serialize_parent_histograms(
    counts: np.ndarray, sums: np.ndarray, larger_children: np.ndarray
) -> bytes:
    """Serialize each parent's counts and sums under the cell indices of its larger child."""
    nonempty_cells = np.flatnonzero(counts > 0)
    parents, bins = np.divmod(nonempty_cells, counts.shape[1])
    return _serialize_histogram(
        larger_children[parents] * counts.shape[1] + bins,
        counts.take(nonempty_cells),
        sums.take(nonempty_cells),
    )


def _serialize_histogram(
    cells: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> bytes:
    """Serialize a histogram with delta-encoded cell indices. Deep nodes have small totals, so downcasting saves space."""
    columns = {"gaps": np.diff(cells, prepend=0), "counts": counts, "sums": sums}
    return _serialize_batch(
        pa.record_batch(
            {name: downcast_to_int(values) for name, values in columns.items()}
        )
    )


def _bin_and_serialize_rows(
    bins: Bins, order: np.ndarray, rows: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Bin ``rows`` rows at a time, sort by the features in ``order``, and serialize each chunk with its minimum key."""
    for block in _blocks(batches, rows):
        keys, targets, *features = block.columns
        binned = bins.of(
            np.column_stack(
                [values.to_numpy(zero_copy_only=False) for values in features]
            )
        )
        block = pa.record_batch([keys, targets, binned], BINNED_ROW_SCHEMA).take(
            np.lexsort(as_matrix(binned).T[order[::-1]])
        )
        for start in range(0, len(block), ROWS_PER_STEP):
            chunk = block[start : start + ROWS_PER_STEP]
            yield pa.record_batch(
                {
                    "key": [chunk["key"].to_numpy().min()],
                    "packed": [_serialize_batch(chunk)],
                }
            )


def _serialize_batch(batch: pa.RecordBatch) -> bytes:
    return b"".join([batch.schema.serialize(), batch.serialize()])


def _deserialize_batches(
    batches: Batches, key_col: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for key, payload in zip(batch[key_col].to_pylist(), batch["packed"]):
            yield key, pa.ipc.open_stream(payload.as_buffer()).read_next_batch()


def _blocks(batches: Batches, rows: int) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _to_single_row_batch(values: Iterable, schema: pa.Schema) -> pa.RecordBatch:
    columns = [
        (
            pa.ListArray.from_arrays([0, len(value)], value)
            if isinstance(value, np.ndarray)
            else [value]
        )
        for value in values
    ]
    return pa.record_batch(columns, names=schema.names).cast(schema)
