"""Tests for feature scaling, k-means and silhouette scores against brute-force NumPy references."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.errors import InsufficientDataError
from spokeflow.models import clustering, kmeans, silhouette
from spokeflow.models.arrays import distance_sums
from spokeflow.models.clustering import (
    ClusterSettings,
    StationClusterer,
    KSweepResult,
    UsageFeatureSpace,
)
from spokeflow.models.silhouette import approx_silhouettes, silhouettes
from spokeflow.operators.usage import MEASURES
from spokeflow.queries import usage
from spokeflow.schemas import STATION_CLUSTERS
from spokeflow.storage.warehouse import read_table
from tests.comparing import collect_rows


def names(count):
    return [f"s{i:05d}" for i in range(count)]


def make_usage_space(spark, features):
    columns = dict(zip(MEASURES, np.asarray(features, float).T))
    return UsageFeatureSpace.of(
        spark.createDataFrame(pa.table({"station_id": names(len(features)), **columns}))
    )


def make_points_and_assignments(spark, vectors, groupings):
    points = pa.table(
        {
            "station_id": names(len(vectors)),
            "vector": np.asarray(vectors, float).tolist(),
        }
    )
    assignments = [
        {"station_id": station_id, "grouping": grouping, "cluster_id": int(label)}
        for grouping, labels in enumerate(groupings)
        for station_id, label in zip(names(len(vectors)), labels)
    ]
    return spark.createDataFrame(points), spark.createDataFrame(
        pa.Table.from_pylist(assignments)
    )


def column(df, name, *order_by):
    return np.array(
        [row[-1] for row in collect_rows(df, *order_by, "station_id", name)]
    )


def brute_force_silhouettes(vectors, labels):
    scores = []
    masks = {label: labels == label for label in set(labels)}
    for vector, own_label in zip(vectors, labels):
        distances = np.linalg.norm(vectors - vector, axis=1)
        intra_dist = distances[masks[own_label]].sum() / max(
            masks[own_label].sum() - 1, 1
        )
        inter_dist = min(
            distances[mask].mean()
            for label, mask in masks.items()
            if label != own_label
        )
        scores.append(
            (inter_dist - intra_dist) / max(inter_dist, intra_dist)
            if masks[own_label].sum() > 1
            else 0.0
        )
    return np.array(scores)


def run_lloyd_step(vectors, labels):
    """Return the labels and centroid distances after one Lloyd iteration. Negative input labels mean unassigned."""
    ids = np.unique(labels[labels >= 0])
    distances = np.stack(
        [
            np.linalg.norm(vectors - vectors[labels == label].mean(axis=0), axis=1)
            for label in ids
        ]
    )
    return ids[distances.argmin(axis=0)], distances.min(axis=0)


def test_z_scores_use_population_stddev_and_are_zero_for_constant_features(spark):
    space = make_usage_space(spark, [[1, 0.1, 5, 0, 10], [3, 0.1, 7, 0, 30]] * 3)
    assert collect_rows(space.standardized())[0] == (
        "s00000",
        pytest.approx(-1),
        0,
        pytest.approx(-1),
        0,
        pytest.approx(-1),
    )


def test_silhouettes_use_unsquared_euclidean_distance(spark):
    scores = silhouettes(
        *make_points_and_assignments(spark, [[0], [1], [4], [6]], [[0, 0, 1, 1]])
    )
    assert column(scores, "silhouette").mean() == pytest.approx(0.653734, abs=1e-6)


def test_silhouette_is_zero_for_singletons_and_identical_points_and_omitted_for_single_cluster(
    spark,
):
    scores = silhouettes(
        *make_points_and_assignments(
            spark, [[0.1], [0.1], [0.1], [9]], [[0, 0, 1, 2], [5, 5, 5, 5]]
        )
    )
    assert collect_rows(scores, "grouping", "silhouette") == [(0, 0.0)] * 4


@pytest.mark.parametrize("block_rows", [70, 11])
def test_silhouettes_are_exact_across_many_tiles(spark, block_rows):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(200, 5))
    groupings = [rng.integers(0, 4, 200) * 10**12, vectors[:, 0] > 0]
    scores = silhouettes(
        *make_points_and_assignments(spark, vectors, groupings),
        max_block_rows=block_rows,
    )
    expected = np.concatenate(
        [brute_force_silhouettes(vectors, labels) for labels in groupings]
    )
    np.testing.assert_allclose(
        column(scores, "silhouette", "grouping"), expected, atol=1e-12
    )


@pytest.mark.parametrize("shape", ["ball", "heavy-tailed", "line", "blobs"])
def test_approx_mean_silhouette_per_cluster_is_close_to_exact(spark, shape):
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(1_500, 5))
    blobs = rng.normal(size=(4, 5))[rng.integers(0, 4, len(noise))] + noise / 20
    datasets = {
        "ball": noise,
        "heavy-tailed": np.exp(1.5 * noise),
        "line": noise * [1, 0, 0, 0, 0],
        "blobs": blobs,
    }
    vectors = datasets[shape]
    vectors[0] += 40
    quantile_bins = np.digitize(vectors[:, 0], np.quantile(vectors[:, 0], [0.1, 0.6]))
    groupings = [rng.integers(0, 3, len(vectors)), quantile_bins]
    estimates = approx_silhouettes(
        *make_points_and_assignments(spark, vectors, groupings), dimensions=5
    )
    for labels, estimated in zip(
        groupings, column(estimates, "silhouette", "grouping").reshape(2, -1)
    ):
        errors = estimated - brute_force_silhouettes(vectors, labels)
        assert max(abs(errors[labels == label].mean()) for label in set(labels)) < 0.02


def test_recovers_highly_imbalanced_clusters(spark):
    rng = np.random.default_rng(2)
    centres = np.array(
        [[50, 3.0, 8, 10, 9], [10, 0.4, 14, 40, 2], [25, 1.0, 20, 20, 5]]
    )
    true_labels = rng.choice(3, 16_384, p=[0.6, 0.399, 0.001])
    space = make_usage_space(
        spark, centres[true_labels] * rng.normal(1, 0.002, (len(true_labels), 5))
    )
    model = StationClusterer.fit(
        space, ClusterSettings(candidates=(2, 3, 4), starts=2, exact_silhouette=False)
    )
    expected = np.array(["commuter hub", "leisure / weekend", "balanced / mixed"])[
        true_labels
    ]
    assert (
        model.chosen_k == 3
        and (column(model.assign(space.usage), "cluster_label") == expected).all()
    )


def test_seeding_does_not_depend_on_partitioning(spark):
    points, _ = make_points_and_assignments(
        spark, np.random.default_rng(3).normal(size=(300, 5)), [[0] * 300]
    )
    coalesced, repartitioned = (
        kmeans.init_centres(df, 5, [3, 2], 0)
        for df in (points.coalesce(1), points.repartition(4))
    )
    assert [centres.vectors.tolist() for centres in coalesced] == [
        centres.vectors.tolist() for centres in repartitioned
    ]


def test_approx_silhouette_tiles_contain_a_single_version(spark, monkeypatch):
    tile_sums = silhouette._tile_sums

    def checked_tile_sums(points, sites):
        if len(points) > 12 or sites["grouping"].nunique() > 1:
            raise AssertionError("a tile spans several versions")
        return tile_sums(points, sites)

    monkeypatch.setattr(silhouette, "_tile_sums", checked_tile_sums)
    rng = np.random.default_rng(4)
    versions = [rng.permutation(12) % 3 for _ in range(100)]
    assert (
        approx_silhouettes(
            *make_points_and_assignments(spark, rng.normal(size=(12, 5)), versions),
            dimensions=5,
        ).count()
        == 1_200
    )


def test_identical_stations_form_one_cluster(spark):
    space = make_usage_space(spark, [[1, 1, 1, 1, 1]] * 8)
    model = StationClusterer.fit(space)
    assert (
        model.chosen_k,
        model.silhouette,
        set(column(model.assign(space.usage), "cluster_id")),
    ) == (2, 0.0, {0})


def test_k_sweep_raises_with_too_few_stations(spark):
    with pytest.raises(InsufficientDataError, match="only 7 stations"):
        KSweepResult.run(make_usage_space(spark, np.eye(7, 5)))


@pytest.fixture(scope="module")
def station_scores(spark, folder):
    return {
        station_id: scores
        for station_id, *scores in collect_rows(usage.standardize_usage(spark, folder))
    }


def assert_refined_like_brute_force(refined_df, vectors):
    labels = np.array(
        [
            -1 if label is None else label
            for label in column(refined_df, "start_cluster_id")
        ]
    )
    for _ in range(kmeans.MAX_ITERATIONS):
        labels, distances = run_lloyd_step(vectors, labels)
    assert (column(refined_df, "cluster_id") == labels).all()
    np.testing.assert_allclose(column(refined_df, "distance"), distances, atol=1e-12)


def test_refinement_drops_cluster_emptied_by_tie_breaking(spark):
    space = make_usage_space(
        spark, [[position, 0, 0, 0, 0] for position in (-1, 1, 0, 8, -8)]
    )
    _, initial_df = make_points_and_assignments(spark, [[0]] * 4, [[3, 3, 7, 50]])
    refined_df = clustering.refine_clusters(space, initial_df)
    assert set(column(refined_df, "cluster_id")) == {3, 50}
    assert_refined_like_brute_force(refined_df, column(space.points(), "vector"))
    assert (
        clustering.refine_clusters(space, initial_df.limit(0)).dtypes
        == refined_df.dtypes
    )
    assert clustering.refine_clusters(space, initial_df.limit(0)).isEmpty()


def test_distance_sums_for_full_block_are_exact_with_bounded_memory():
    rng = np.random.default_rng(0)
    sites = rng.normal(size=(silhouette.MAX_BLOCK_ROWS - 1, 2))
    points = sites[::211]
    variances = np.arange(len(sites)) % 2 / 4
    weights = rng.random((len(sites), 3))
    tracemalloc.start()
    try:
        sums = distance_sums(points, sites, variances, weights)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    expected = [
        np.sqrt(np.square(sites - point).sum(axis=1) + variances) @ weights
        for point in points
    ]
    assert sums == pytest.approx(np.array(expected), rel=1e-12)
    assert peak_bytes < 4 * 2**20
