"""Tests for the distributed regression forest, checked against a recursive reference implementation."""

from __future__ import annotations

import math
import tracemalloc
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit, nullif, xxhash64

from spokeflow.errors import ModelNotFoundError, InsufficientDataError
from spokeflow.models import forest
from spokeflow.models.arrays import downcast_to_int, sample_poisson
from spokeflow.models.binning import Bins
from spokeflow.models.forecaster import ROW_KEY, Forecaster
from spokeflow.models.forest import ForestSettings
from spokeflow.models.routing import NO_CUT, TreeRoutes, RowBitsets
from spokeflow.operators.demand_features import FEATURE_COLUMNS
from spokeflow.storage.files import Location
from tests.measuring import measured

SETTINGS = ForestSettings(trees=5, max_depth=5, seed=3)


def make_features_df(spark, count, target="lag_1h * (hour % 3) + hash(ts) % 4"):
    feature_exprs = [f"hash(id, '{name}') % 6 AS {name}" for name in FEATURE_COLUMNS]
    df = spark.range(count).selectExpr(
        "string(id % 7) AS station_id", "id AS ts", *feature_exprs
    )
    return df.withColumn("net_flow", expr(target))


def fit_reference_tree(sample, train_rows, depth):
    """Fit a tree by exhaustive split search in exact arithmetic and return its per-row prediction function.

    Thresholds are midpoints between adjacent feature values in ``train_rows``.
    """

    def explained_sum_of_squares(rows):
        return Fraction(sum(row.net_flow for row in rows) ** 2, len(rows))

    best_split = None
    best_gain = explained_sum_of_squares(sample)
    for feature in FEATURE_COLUMNS if depth else ():
        for split_value in sorted({row[feature] for row in sample})[:-1]:
            subsets = [
                [row for row in sample if (row[feature] > split_value) == is_right]
                for is_right in (False, True)
            ]
            if (gain := sum(map(explained_sum_of_squares, subsets))) > best_gain:
                best_split = (feature, split_value, subsets)
                best_gain = gain
    if best_split is None:
        return lambda row: sum(sample_row.net_flow for sample_row in sample) / len(
            sample
        )
    feature, split_value, subsets = best_split
    children = [fit_reference_tree(subset, train_rows, depth - 1) for subset in subsets]
    threshold = (
        split_value
        + min(row[feature] for row in train_rows if row[feature] > split_value)
    ) / 2
    return lambda row: children[row[feature] > threshold](row)


@pytest.mark.parametrize("count", [1, 12, 300])
def test_predictions_match_reference_trees(spark, count):
    train_df = make_features_df(spark, count)
    rows = (
        train_df.withColumn("key", xxhash64(lit(SETTINGS.seed), *ROW_KEY))
        .orderBy("key")
        .collect()
    )
    trees = []
    for tree_id in range(SETTINGS.trees):
        weights = sample_poisson(np.array([row.key for row in rows]), tree_id)
        weights[0] = max(weights[0], 1)
        sample = [row for row, weight in zip(rows, weights) for _ in range(weight)]
        trees.append(fit_reference_tree(sample, rows, SETTINGS.max_depth))
    scored = (
        Forecaster.fit(train_df, SETTINGS)
        .predict(make_features_df(spark, 500))
        .collect()
    )
    expected = [np.mean([tree(row) for tree in trees]) for row in scored]
    assert [row.predicted_value for row in scored] == pytest.approx(expected)


def test_forest_depends_on_seed_but_not_on_block_size_or_partitioning(spark):
    train_df = make_features_df(spark, 3_000)
    settings = replace(SETTINGS, max_depth=3)
    baseline = Forecaster.fit(train_df.coalesce(1), settings)
    assert (
        Forecaster.fit(train_df.repartition(7), replace(settings, rows_per_block=250))
        == baseline
    )
    assert Forecaster.fit(train_df, replace(settings, seed=4)) != baseline


def test_binned_rows_are_shuffled_and_staged_once_then_cleaned_up(spark, monkeypatch):
    written_locations = []
    original_write = Location.write_parquet

    def spy_write_parquet(location, df):
        written_locations.append(location)
        original_write(location, df)

    monkeypatch.setattr(Location, "write_parquet", spy_write_parquet)
    with measured(spark) as metrics:
        Forecaster.fit(make_features_df(spark, 20_000), SETTINGS)
    assert 20_000 <= metrics["shuffled"] < 21_000
    assert [location.exists() for location in written_locations] == [False]


def test_training_passes_read_batches_instead_of_individual_rows(spark):
    with measured(spark) as metrics:
        Forecaster.fit(make_features_df(spark, 20_000), SETTINGS)
    assert metrics["read"] < 5 * 20_000


def test_histogram_subtraction_preserves_deep_trees_with_fractional_targets(spark):
    train_df = make_features_df(spark, 3_000, "lag_1h * hour / 8 + hash(ts) % 4")
    settings = replace(SETTINGS, max_depth=9)
    assert Forecaster.fit(
        train_df, replace(settings, rows_per_block=2_000)
    ) == Forecaster.fit(train_df, settings)


def test_level_pass_skips_rows_of_node_with_derived_histogram():
    keys = np.arange(1_000)
    is_right = keys % 10 == 0
    bin_lists = pa.FixedSizeListArray.from_arrays(is_right.astype(np.int16), 1)
    block = pa.record_batch(
        {
            "key": keys,
            "target": 2.0 * is_right,
            "bins": bin_lists,
            "share": np.zeros_like(keys),
        }
    )
    stump = dict(
        zip(
            forest.TREE_SCHEMA.names,
            [0, 1_000, 1, [1, 1, 2], [0, 0, 0], [0, NO_CUT, NO_CUT], [0.2, 0.0, 2.0]],
        )
    )
    trees = pa.Table.from_pylist([stump], forest.TREE_SCHEMA)
    derived_nodes = pa.chunked_array([[[0]]])
    (histogram,) = forest._LevelPass(
        trees, 1, Bins({"hour": [0.5]}), 1, len(keys), -1, derived_nodes
    ).histograms([block])
    total_weight = sample_poisson(keys[is_right], 0).sum()
    assert histogram.to_pylist() == [
        {"tree": 0, "cells": [3], "counts": [total_weight], "sums": [2 * total_weight]}
    ]


@pytest.mark.parametrize("count", [1, 64, 5_001])
def test_bitset_routing_matches_per_row_traversal(count):
    rng = np.random.default_rng(count)
    offsets = np.arange(0, 121, 4)
    nodes = np.arange(2**11 - 1)
    binned = (rng.integers(4, size=(count, 30)) + offsets[:-1]).astype(np.int16)
    feature = rng.integers(30, size=len(nodes))
    is_leaf = (nodes >= len(nodes) // 2) | (nodes % 23 == 22)
    left = np.where(is_leaf, nodes, 2 * nodes + 1)
    split_bin = np.where(is_leaf, NO_CUT, offsets[feature] + 1)
    bitsets = RowBitsets(binned, offsets)
    node_mask = nodes % 3 != 1
    expected_nodes = np.zeros(count, int)
    for depth in range(11):
        rows, actual_nodes = bitsets.reaching(
            TreeRoutes(left, feature, split_bin), depth, node_mask
        )
        assert rows.tolist() == np.flatnonzero(node_mask[expected_nodes]).tolist()
        assert actual_nodes.tolist() == expected_nodes[rows].tolist()
        expected_nodes = left[expected_nodes] + (
            binned[np.arange(count), feature[expected_nodes]]
            > split_bin[expected_nodes]
        )


def root_histograms(targets):
    """Return a lazy root histogram iterator for one tree, the binned features and the bootstrap weights.

    Each of the eight features has two bins, selected by one bit of the row index.
    """
    keys = np.arange(len(targets))
    bins = Bins(dict.fromkeys(FEATURE_COLUMNS, [0.5]))
    binned = ((keys[:, None] >> np.arange(8) & 1) + bins.offsets[:-1]).astype(np.int16)
    bin_lists = pa.FixedSizeListArray.from_arrays(binned.ravel(), 8)
    block = pa.record_batch(
        {
            "key": keys,
            "target": targets,
            "bins": bin_lists,
            "share": np.zeros_like(keys),
        }
    )
    root = dict(
        zip(forest.TREE_SCHEMA.names, [0, 0, 0, [0], [0], [forest.NO_CUT], [0.0]])
    )
    level_pass = forest._LevelPass(
        pa.Table.from_pylist([root], forest.TREE_SCHEMA),
        0,
        bins,
        1,
        len(keys),
        sure_key=-1,
    )
    return level_pass.histograms([block]), binned, sample_poisson(keys, 0)


def test_level_pass_peak_memory_is_under_twice_the_binned_data_size():
    histograms, binned, _ = root_histograms(np.ones(SETTINGS.rows_per_block))
    tracemalloc.start()
    try:
        list(histograms)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 2 * binned.nbytes


@pytest.mark.parametrize("scale", [1.0, 0.25, 2.0**19, 2.0**40])
def test_histograms_are_exact_for_integer_fractional_and_large_targets(scale):
    targets = (np.arange(70_001) % 11 - 7) * scale
    (histogram,), binned, weights = root_histograms(targets)
    counts, sums = (
        np.bincount(binned.ravel(), values.repeat(8)).tolist()
        for values in (weights, weights * targets)
    )
    assert histogram.to_pylist() == [
        {"tree": 0, "cells": list(range(16)), "counts": counts, "sums": sums}
    ]


def test_histogram_with_small_totals_serializes_to_under_six_bytes_per_cell():
    keys = np.arange(2_560)
    bins = Bins(dict.fromkeys(FEATURE_COLUMNS, list(range(255))))
    bin_lists = bins.of(keys[:, None].repeat(len(FEATURE_COLUMNS), axis=1) % 256)
    serialized_rows = forest._serialize_batch(
        pa.record_batch([keys, keys % 5 - 2.0, bin_lists], forest.BINNED_ROW_SCHEMA)
    )
    root = dict(zip(forest.TREE_SCHEMA.names, [0, 0, 0, [0], [0], [NO_CUT], [0.0]]))
    level_pass = forest._LevelPass(
        pa.Table.from_pylist([root], forest.TREE_SCHEMA),
        0,
        bins,
        1,
        len(keys),
        sure_key=-1,
    )
    (histogram,) = level_pass.packed_histograms(
        [pa.record_batch({"share": [0], "packed": [serialized_rows]})]
    )
    assert histogram["packed"].nbytes < 6 * bins.count
    (grown_tree,) = level_pass.grown(False, [histogram])
    assert grown_tree["drawn"].to_pylist() == [sample_poisson(keys, 0).sum()]


@pytest.mark.parametrize(
    "numbers, width",
    [
        ([], 1),
        ([-127, 127], 1),
        ([0, 128], 2),
        ([-40_000], 4),
        ([2**31], 8),
        ([1, 0.5], 8),
    ],
)
def test_downcast_uses_smallest_lossless_dtype(numbers, width):
    downcast = downcast_to_int(np.array(numbers, np.float64))
    assert (downcast.tolist(), downcast.itemsize) == (numbers, width)


def test_bitsets_route_all_rows_right_when_split_is_below_min_bin():
    bitsets = RowBitsets(np.array([[200], [255], [201]], np.int16), np.array([0, 256]))
    stump = TreeRoutes(
        np.array([1, 1, 2]), np.zeros(3, int), np.array([199, NO_CUT, NO_CUT])
    )
    for node, expected in {1: [], 2: [0, 1, 2]}.items():
        rows, nodes = bitsets.reaching(stump, 1, np.arange(3) == node)
        assert (rows.tolist(), nodes.tolist()) == (expected, [node] * len(expected))


def test_constant_target_yields_single_leaf_trees(spark):
    model = Forecaster.fit(make_features_df(spark, 200, "-3"), SETTINGS)
    assert model.forest["value"].to_pylist() == [[-3.0]] * SETTINGS.trees
    assert model.predict(make_features_df(spark, 0)).count() == 0


def test_saved_forest_round_trips_and_legacy_format_is_rejected(spark, warehouse):
    model = warehouse.models.save(
        Forecaster.fit(make_features_df(spark, 200), replace(SETTINGS, max_depth=2)),
        "v",
    )
    assert warehouse.models.load(Forecaster, "v") == model
    with pytest.raises(ModelNotFoundError, match="train the models again"):
        Forecaster.load(warehouse.root, {})


def test_fit_raises_on_empty_input_or_null_features(spark):
    with pytest.raises(InsufficientDataError):
        Forecaster.fit(make_features_df(spark, 0), SETTINGS)
    with pytest.raises(Exception, match="lacks one of the inputs"):
        Forecaster.fit(
            make_features_df(spark, 50).withColumn("hour", nullif("ts", lit(7))),
            SETTINGS,
        )


@pytest.mark.parametrize(
    "shape", [{"trees": 0}, {"trees": 2_049}, {"max_depth": 16}, {"max_bins": 1}]
)
def test_out_of_range_settings_are_rejected(shape):
    with pytest.raises(ValueError):
        ForestSettings(**shape)


def test_binning_separates_low_cardinality_values_and_rare_large_values(spark):
    df = spark.range(10_000).selectExpr(
        "id % 3 AS few", "IF(id < 100, 10 * id, id % 2) AS skewed", "true AS same"
    )
    edges = Bins.fit(df, df.columns, max_bins=16).edges
    assert (edges["few"], edges["same"]) == ([0.5, 1.5], [])
    assert len(edges["skewed"]) < 16 and sum(edge > 10 for edge in edges["skewed"]) >= 5


def test_bootstrap_weights_are_poisson_distributed_and_independent_across_trees():
    first, second = (sample_poisson(np.arange(200_000), tree_id) for tree_id in (0, 1))
    expected_pmf = [1 / math.e / math.factorial(count) for count in range(5)]
    assert np.bincount(first)[:5] / len(first) == pytest.approx(expected_pmf, abs=0.004)
    assert abs(np.corrcoef(first, second)[0, 1]) < 0.01
