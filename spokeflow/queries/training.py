"""Queries that train, save and apply the forecasting, anomaly detection and clustering models."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokeflow.models.isolation import IsolationForest
from spokeflow.operators import deliveries, readiness
from spokeflow.plans import backfill, roundtrip, scoring, training
from spokeflow.plans.training import DEFAULTS, TrainingSettings
from spokeflow.queries import DEFAULT_AS_OF
from spokeflow.queries.demand import demand_features
from spokeflow.queries.stock import anomaly_features
from spokeflow.queries.usage import usage_features
from spokeflow.schemas import (
    BASE_TABLES,
    PREDICTIONS,
    SNAPSHOTS,
    STATIONS,
    TRIP_ROWS,
    TRIPS,
)
from spokeflow.storage.scratch import stage
from spokeflow.storage.warehouse import Warehouse, read_table


def readiness_gate(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether the data is fresh enough for training and report the model version the run would use."""
    return readiness.check_readiness(
        read_table(spark, folder, SNAPSHOTS), read_table(spark, folder, TRIPS), as_of
    )


def training_input_guards(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Check whether each model has enough usable training rows, without fitting it."""
    demand = demand_features(spark, folder, as_of)
    snapshots = anomaly_features(spark, folder, as_of)
    return readiness.check_input_counts(
        demand, snapshots, usage_features(spark, folder), DEFAULTS.clusters.min_stations
    )


def train_demand_forecast(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Train and save the forecaster, and return its backtest predictions with actual and baseline values."""
    return training.forecast_demand(
        Warehouse.working_copy(spark, folder, STATIONS, TRIPS), as_of, settings
    )


def detect_station_anomalies(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Train and save the anomaly detector, and return the flagged snapshots."""
    return training.detect_anomalies(
        Warehouse.working_copy(spark, folder, STATIONS, SNAPSHOTS), as_of, settings
    )


def cluster_stations(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Train and save the clustering model, and return each station's cluster assignment and label."""
    return training.cluster_stations(
        Warehouse.working_copy(spark, folder, STATIONS, TRIPS), as_of, settings
    )


def isolation_scores(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the anomaly score and severity of every recent snapshot, flagged or not, for tuning alert thresholds."""
    features = stage(anomaly_features(spark, folder, as_of).dropna())
    return training.score_anomalies(IsolationForest.fit(features), features)


def train_and_score_models(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Run the daily training job and return its logged metrics."""
    warehouse = Warehouse.working_copy(spark, folder, *BASE_TABLES)
    training.train_all(warehouse, as_of, settings)
    return training.read_run_metrics(warehouse, as_of)


def retrain_model_version(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    first_trees: int = 50,
    trees: int = 200,
) -> DataFrame:
    """Train a model version, merge the incoming rides and retrain it; return both runs' verified metrics."""
    warehouse = Warehouse.working_copy(spark, folder, *BASE_TABLES)

    def train_and_verify(run_number: int, num_trees: int) -> DataFrame:
        settings = replace(DEFAULTS, forest=replace(DEFAULTS.forest, trees=num_trees))
        training.train_all(warehouse, as_of, settings)
        return roundtrip.verify_run(warehouse, as_of, settings).select(
            lit(run_number).alias("run"), "*"
        )

    first_run_metrics = train_and_verify(1, first_trees)
    backfill.add_rides(
        warehouse, read_table(spark, folder, TRIP_ROWS), deliveries.FILE_ORDER
    )
    return first_run_metrics.unionByName(train_and_verify(2, trees))


def predict_live_demand(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Predict the next hour's demand with the served model version and return the stored forecasts.

    The input folder contains only tables, so a forecaster is first trained and saved under that version.
    """
    warehouse = Warehouse.working_copy(
        spark, folder, STATIONS, TRIPS, SNAPSHOTS, PREDICTIONS
    )
    training.restore_forecaster(
        warehouse, as_of, scoring.get_served_forecast_version(warehouse), settings
    )
    return scoring.predict_live(warehouse, as_of)


def model_roundtrip(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Train, save and reload all three models, and return each station's output before and after reloading."""
    return roundtrip.save_and_reload(
        Warehouse.working_copy(spark, folder, STATIONS, TRIPS, SNAPSHOTS),
        as_of,
        settings,
    )
