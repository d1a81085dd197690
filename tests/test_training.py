"""Tests for training, live scoring and the full refresh on a synthetic network with known patterns."""

from __future__ import annotations

import numpy as np
import pytest

from spokeflow import schemas
from spokeflow.errors import ModelNotFoundError, InsufficientDataError
from spokeflow.models.clustering import ClusterSettings
from spokeflow.models.forecaster import Forecaster
from spokeflow.models.forest import ForestSettings
from spokeflow.operators.demand_features import FEATURE_COLUMNS
from spokeflow.plans import scoring, training
from spokeflow.queries import refresh
from spokeflow.schemas import (
    ANOMALY_FLAGS,
    MODEL_RUNS,
    PREDICTIONS,
    SNAPSHOTS,
    STATION_CLUSTERS,
    STATIONS,
    TRIPS,
)
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    insert_rows,
    make_hourly_row,
    report,
    make_ride,
    make_snapshot,
    station,
)

VERSION = "20250604T143000Z"
NEXT_HOUR = NOW + 30 * MINUTE
ARCHETYPES = {"commuter": "commuter hub", "leisure": "leisure / weekend"}
RESULT_TABLES = (PREDICTIONS, ANOMALY_FLAGS, STATION_CLUSTERS, MODEL_RUNS)

# Small models for tests that check run tracking rather than model accuracy.
SMALL_SETTINGS = training.TrainingSettings(
    forest=ForestSettings(trees=3, max_depth=3),
    clusters=ClusterSettings(candidates=(2, 3), starts=2),
)


def test_each_tree_samples_from_full_training_set(spark):
    feature_exprs = [f"id % 7 AS {name}" for name in FEATURE_COLUMNS]
    train_df = spark.range(40_000).selectExpr(
        "string(id) AS station_id", "id AS ts", "id % 3 AS net_flow", *feature_exprs
    )
    model = Forecaster.fit(train_df, ForestSettings(trees=16, max_depth=1))
    sample_sizes = model.forest["drawn"].to_pylist()
    assert (
        sample_sizes == pytest.approx([40_000] * 16, rel=0.03)
        and ForestSettings().trees == 200
    )


def test_live_scoring_requires_trained_model(warehouse):
    with pytest.raises(ModelNotFoundError, match="train the models first"):
        scoring.predict_live(warehouse, NOW)


def test_stale_data_aborts_training_before_any_write(warehouse):
    insert_rows(warehouse, SNAPSHOTS, [make_snapshot("a", NOW - HOUR, 1)])
    with pytest.raises(InsufficientDataError, match="no trips"):
        training.train_all(warehouse, NOW)
    insert_rows(warehouse, TRIPS, [make_ride("r", "1", "1", NOW)])
    with pytest.raises(InsufficientDataError, match="no recent snapshots"):
        training.train_all(warehouse, NOW + MINUTE)
    assert warehouse.root.names() == [SNAPSHOTS.name, TRIPS.name]


@pytest.mark.parametrize(
    "hours, message",
    [
        (0, "no recent hourly demand"),
        (168, "all its lags"),
        (169, "no rows to train on"),
    ],
)
def test_forecaster_raises_descriptive_error_on_insufficient_data(
    warehouse, hours, message
):
    insert_rows(warehouse, STATIONS, [station("a")])
    insert_rows(
        warehouse,
        schemas.HOURLY_DEMAND,
        [make_hourly_row("a", NOW - hours_ago * HOUR, 1) for hours_ago in range(hours)],
    )
    with pytest.raises(InsufficientDataError, match=message):
        training.forecast_demand(warehouse, NOW)


@pytest.mark.parametrize(
    "age, message", [(31 * DAY, "no recent snapshots"), (DAY, "enough history")]
)
def test_anomaly_detector_raises_descriptive_error_on_insufficient_data(
    warehouse, age, message
):
    insert_rows(warehouse, STATIONS, [station("a")])
    insert_rows(warehouse, SNAPSHOTS, [make_snapshot("a", NOW - age, 1)])
    with pytest.raises(InsufficientDataError, match=message):
        training.detect_anomalies(warehouse, NOW)
