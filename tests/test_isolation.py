"""Tests for the isolation forest."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from spokeflow.models import isolation
from spokeflow.models.isolation import (
    IsolationForest,
    IsolationSettings,
    expected_path_length,
    with_severity,
)
from spokeflow.operators.snapshot_features import INPUTS
from spokeflow.queries import training
from tests.building import write_tables
from tests.comparing import assert_rows, collect_rows


def make_features_df(spark, points):
    keys = {
        "station_id": ["a"] * len(points),
        "ts": pa.array(range(len(points)), pa.timestamp("us", "UTC")),
    }
    return spark.createDataFrame(
        pa.table(keys | dict(zip(INPUTS, np.asarray(points, float).T)))
    )


def scores(model, df):
    return np.array(
        [score for _, score in collect_rows(model.score(df), "ts", "anomaly_score")]
    )


def random_path_length(point, sample, rng, depth=0):
    """Return the point's path length in a random isolation tree, generating only the splits on that path."""
    if depth == 8 or len(sample) <= 1:
        return depth + expected_path_length(len(sample))
    feature = rng.integers(sample.shape[1])
    threshold = rng.uniform(sample[:, feature].min(), sample[:, feature].max())
    return random_path_length(
        point,
        sample[(sample[:, feature] > threshold) == (point[feature] > threshold)],
        rng,
        depth + 1,
    )


def test_expected_path_lengths():
    assert [expected_path_length(size) for size in (0, 1, 2, 256)] == [
        0,
        0,
        1,
        pytest.approx(10.2448, abs=1e-4),
    ]


@pytest.mark.parametrize("size", [2, 5, 256])
def test_vectorized_path_lengths_match_per_point_traversal(size):
    rng = np.random.default_rng(size)
    points = rng.integers(6, size=(300, 5)).astype(float)
    tree = isolation._build_tree(points[:size], size, rng)
    num_internal_nodes = len(tree["features"])
    expected = []
    for point in points:
        node = 0
        while node < num_internal_nodes:
            node = (
                2 * node
                + 1
                + int(point[tree["features"][node]] > tree["thresholds"][node])
            )
        expected.append(tree["path_lengths"][node - num_internal_nodes])
    assert (
        isolation._mean_path_lengths(
            points, *[values[None] for values in tree.values()]
        ).tolist()
        == expected
    )


def test_scores_match_simulation_and_injected_outliers_rank_first(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60_000, 5))
    points[:3] = [[9, 9, 9, 9, 9], [-9, 9, -9, 9, -9], [0, 0, 0, 0, 0]]
    features_df = make_features_df(spark, points)
    actual_scores = scores(IsolationForest.fit(features_df), features_df)
    assert set(np.argsort(-actual_scores)[:2]) == {0, 1}
    for point, score in zip(points[:8], actual_scores):
        samples = points[rng.integers(len(points), size=(400, 256))]
        lengths = [random_path_length(point, sample, rng) for sample in samples]
        assert score == pytest.approx(
            2 ** (-np.mean(lengths) / expected_path_length(256)), abs=0.03
        )


def test_forest_depends_on_seed_but_not_on_partitioning(spark):
    features_df = make_features_df(
        spark, np.random.default_rng(1).normal(size=(6_000, 5))
    )

    def fit_trees(df, seed):
        return IsolationForest.fit(df, IsolationSettings(trees=10, seed=seed)).trees

    assert fit_trees(features_df, 0).equals(fit_trees(features_df.repartition(5), 0))
    assert not fit_trees(features_df, 0).equals(fit_trees(features_df, 1))


@pytest.mark.parametrize("count", [1, 2, 300])
def test_identical_rows_are_not_outliers_and_have_zero_severity(spark, count):
    features_df = make_features_df(spark, np.ones((count, 5)))
    scored_df = with_severity(IsolationForest.fit(features_df).score(features_df))
    assert_rows(
        scored_df.select("anomaly_score", "is_outlier", "severity_score"),
        [(0.5, False, 0.0)] * count,
    )


def test_empty_snapshots_yield_no_scores(spark, tmp_path):
    assert training.isolation_scores(spark, write_tables(tmp_path, {})).isEmpty()


def test_largest_deviations_in_sample_data_are_flagged(spark, sample_tables):
    scored_df = training.isolation_scores(spark, sample_tables)
    scored_pdf = scored_df.toPandas()
    extreme_pdf = scored_pdf.loc[
        scored_pdf["deviation_from_hist_avg"]
        .abs()
        .nlargest(len(scored_pdf) // 200)
        .index
    ]
    assert (
        scored_pdf["anomaly_score"].mean() < 0.5
        and extreme_pdf["anomaly_score"].mean() > 0.55
    )
    assert (
        0.02 < scored_pdf["is_outlier"].mean() < 0.3
        and extreme_pdf["is_outlier"].mean() >= 0.9
    )
    assert (scored_pdf["severity_score"].min(), scored_pdf["severity_score"].max()) == (
        0,
        pytest.approx(1),
    )

    outliers = collect_rows(
        scored_df.where("is_outlier"),
        "station_id",
        "ts",
        "deviation_from_hist_avg",
        "severity_score",
    )
    expected = [
        (
            station_id,
            ts,
            "stockout" if deviation < 0 else "overflow",
            severity,
            "20250604T143000Z",
        )
        for station_id, ts, deviation, severity in outliers
    ]
    assert_rows(training.detect_station_anomalies(spark, sample_tables), expected)
