"""Verify that models produce identical scores after a save/load round trip."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lit, zeroifnull

from spokeflow.models.clustering import StationClusterer
from spokeflow.models.forecaster import Forecaster
from spokeflow.models.isolation import IsolationForest
from spokeflow.models.silhouette import silhouettes
from spokeflow.operators import demand_features, evaluation, keyed
from spokeflow.periods import format_version
from spokeflow.plans import scoring, training
from spokeflow.schemas import (
    PREDICTIONS,
    SILHOUETTE_METRIC,
    STATION_CLUSTERS,
    TableSpec,
)
from spokeflow.session import run_concurrently
from spokeflow.storage.registry import Model
from spokeflow.storage.scratch import stage
from spokeflow.storage.warehouse import Warehouse


def save_and_reload(
    warehouse: Warehouse,
    as_of: datetime,
    settings: training.TrainingSettings = training.DEFAULTS,
) -> DataFrame:
    """Fit, save and reload the three models. Returns ``fitted_value`` and ``loaded_value`` per model and station."""
    version = format_version(as_of)

    def score_round_trip(
        fitted_model: Model,
        score_fn: Callable[..., DataFrame],
        features: DataFrame,
        output_col: str,
    ) -> DataFrame:
        warehouse.models.save(fitted_model, version)
        loaded_model = warehouse.models.load(type(fitted_model), version)
        value = col(output_col).cast("double")
        fitted_scores = score_fn(fitted_model, features).select(
            *features.columns, value.alias("fitted_value")
        )
        comparison = score_fn(loaded_model, fitted_scores).select(
            lit(fitted_model.NAME).alias("model_name"),
            "station_id",
            lit(version).alias("model_version"),
            "fitted_value",
            value.alias("loaded_value"),
        )
        return stage(comparison)

    def round_trip_forecaster() -> DataFrame:
        train, _ = training.load_demand_split(warehouse, as_of, settings)
        features = scoring.load_live_features(warehouse, as_of)
        return score_round_trip(
            Forecaster.fit(train, settings.forest),
            Forecaster.predict,
            features,
            "predicted_value",
        )

    def round_trip_detector() -> DataFrame:
        features = training.load_anomaly_features(warehouse, as_of, settings)
        latest_features = keyed.last_per_key(features, ["station_id"], ["ts"])
        return score_round_trip(
            IsolationForest.fit(features, settings.isolation),
            IsolationForest.score,
            latest_features,
            "anomaly_score",
        )

    def round_trip_clusterer() -> DataFrame:
        feature_space = training.load_usage_space(warehouse)
        model = StationClusterer.fit(feature_space, settings.clusters)
        return score_round_trip(
            model, StationClusterer.assign, feature_space.usage, "cluster_id"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            warehouse.spark,
            [round_trip_forecaster, round_trip_detector, round_trip_clusterer],
        ),
    )


def verify_run(
    warehouse: Warehouse,
    as_of: datetime,
    settings: training.TrainingSettings = training.DEFAULTS,
) -> DataFrame:
    """Return the metrics logged by the ``as_of`` run, each with a ``loaded_value`` recomputed from the saved model.

    ``scored_rows`` counts the rows used to compute a metric, and ``stored_rows`` all stored results for the version.
    """
    version = format_version(as_of)

    def build_count_columns(
        scored: DataFrame, results_spec: TableSpec, num_trees: int | None
    ) -> list[Column]:
        stored = warehouse.read(results_spec).filter(col("model_version") == version)
        counts = [lit(df.count()).cast("bigint") for df in (scored, stored)]
        return [
            counts[0].alias("scored_rows"),
            counts[1].alias("stored_rows"),
            lit(num_trees).cast("int").alias("trees"),
        ]

    def evaluate_forecaster() -> DataFrame:
        model = warehouse.models.load(Forecaster, version)
        _, test = training.load_demand_split(warehouse, as_of, settings)
        backtest = model.predict(test).withColumn(
            "baseline_value", col(demand_features.BASELINE)
        )
        error_metrics = evaluation.compute_backtest_metrics(backtest).selectExpr(
            "metric_name", "metric_value AS loaded_value"
        )
        return error_metrics.select(
            "*", *build_count_columns(test, PREDICTIONS, model.trees)
        )

    def evaluate_clusterer() -> DataFrame:
        feature_space = training.load_usage_space(warehouse)
        assignments = warehouse.models.load(StationClusterer, version).assign(
            feature_space.usage
        )
        scores = silhouettes(
            feature_space.points(),
            assignments.selectExpr("station_id", "0 AS grouping", "cluster_id"),
        )
        mean_silhouette = zeroifnull(avg("silhouette")).alias("loaded_value")
        metric_name = lit(SILHOUETTE_METRIC).alias("metric_name")
        return scores.agg(
            metric_name,
            mean_silhouette,
            *build_count_columns(feature_space.usage, STATION_CLUSTERS, None),
        )

    # The anomaly detector logs no metrics, so only check that it loads.
    warehouse.models.load(IsolationForest, version)
    recomputed = reduce(
        DataFrame.unionByName,
        run_concurrently(warehouse.spark, [evaluate_forecaster, evaluate_clusterer]),
    )
    logged = training.read_run_metrics(warehouse, as_of).drop("run_ts", "model_version")
    return stage(
        logged.join(recomputed, "metric_name").select(
            *logged.columns, *recomputed.columns[1:]
        )
    )
