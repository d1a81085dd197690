"""Daily training: fit three models under one version and write their results and metrics.

The version is derived from the run's ``as_of``. A rerun refits the models on the current tables and
settings, and replaces that version's saved models, results and metrics without creating duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from spokeflow.errors import InsufficientDataError
from spokeflow.functions import rules
from spokeflow.models.clustering import (
    ClusterSettings,
    StationClusterer,
    UsageFeatureSpace,
)
from spokeflow.models.forecaster import Forecaster
from spokeflow.models.forest import ForestSettings
from spokeflow.models.isolation import IsolationForest, IsolationSettings, with_severity
from spokeflow.operators import (
    demand_features,
    evaluation,
    readiness,
    snapshot_features,
    usage,
)
from spokeflow.operators.demand import with_station_id
from spokeflow.periods import Clock, as_utc, midnight_before, format_version
from spokeflow.plans import results
from spokeflow.plans.hourly import read_hourly_by_any_key, read_hourly_demand
from spokeflow.schemas import MODEL_RUNS, SILHOUETTE_METRIC, SNAPSHOTS, STATIONS, TRIPS
from spokeflow.session import create_single_row_df, run_concurrently
from spokeflow.storage.scratch import stage
from spokeflow.storage.warehouse import Warehouse


@dataclass(frozen=True)
class TrainingSettings:
    """Lookback windows and hyperparameters for each model. A demand lookback of None uses the full history."""

    demand_lookback_days: int | None = demand_features.LOOKBACK_DAYS
    snapshot_lookback_days: int = snapshot_features.LOOKBACK_DAYS
    test_fraction: float = demand_features.TEST_FRACTION
    forest: ForestSettings = ForestSettings()
    isolation: IsolationSettings = IsolationSettings()
    clusters: ClusterSettings = ClusterSettings()


DEFAULTS = TrainingSettings()


def train_all(
    warehouse: Warehouse,
    as_of: datetime,
    settings: TrainingSettings = DEFAULTS,
    now: Clock | None = None,
) -> str:
    """Train and score the three models concurrently and return their version. Fails fast on stale data."""
    check_result = readiness.check_readiness(
        _read_recent_snapshots(warehouse, as_of, days=1), warehouse.read(TRIPS), as_of
    ).first()
    if not check_result.ready:
        raise InsufficientDataError(f"not ready to train: {check_result.reason}")
    jobs = (partial(forecast_demand, now=now), detect_anomalies, cluster_stations)
    run_concurrently(
        warehouse.spark, [partial(job, warehouse, as_of, settings) for job in jobs]
    )
    return check_result.model_version


def forecast_demand(
    warehouse: Warehouse,
    as_of: datetime,
    settings: TrainingSettings = DEFAULTS,
    now: Clock | None = None,
) -> DataFrame:
    """Fit the forecaster on a chronological train/test split, and write its backtest predictions and error metrics.

    The version with the latest prediction is the one served. Pass ``now`` if live scoring continues
    during training: the backtest is then timestamped at write time, so that the new version is served.
    """
    version = format_version(as_of)
    train, test = load_demand_split(warehouse, as_of, settings)
    model = warehouse.models.save(Forecaster.fit(train, settings.forest), version)
    backtest = stage(
        model.predict(test).select(
            "station_id",
            col("ts").alias("target_ts"),
            demand_features.TARGET,
            col(demand_features.BASELINE).alias("baseline_value"),
            lit(version).alias("model_version"),
            "predicted_value",
        )
    )
    results.store_predictions(warehouse, backtest, now() if now else as_of)
    _log_run(
        warehouse, Forecaster.NAME, as_of, evaluation.compute_backtest_metrics(backtest)
    )
    return backtest


def detect_anomalies(
    warehouse: Warehouse, as_of: datetime, settings: TrainingSettings = DEFAULTS
) -> DataFrame:
    """Fit the anomaly detector on recent snapshots and write a risk flag for each outlier."""
    version = format_version(as_of)
    features = load_anomaly_features(warehouse, as_of, settings)
    model = warehouse.models.save(
        IsolationForest.fit(features, settings.isolation), version
    )
    outliers = score_anomalies(model, features).filter("is_outlier")
    flags = outliers.select(
        "station_id",
        "ts",
        rules.risk_type(col("deviation_from_hist_avg")).alias("risk_type"),
        "severity_score",
        lit(version).alias("model_version"),
    )
    results.store_flags(warehouse, flags)
    return flags


def cluster_stations(
    warehouse: Warehouse, as_of: datetime, settings: TrainingSettings = DEFAULTS
) -> DataFrame:
    """Cluster stations by usage over the full history, and write the assignments and silhouette score."""
    version = format_version(as_of)
    feature_space = load_usage_space(warehouse)
    model = warehouse.models.save(
        StationClusterer.fit(feature_space, settings.clusters), version
    )
    assignments = model.assign(feature_space.usage).select(
        "station_id",
        "cluster_id",
        "cluster_label",
        lit(model.chosen_k).alias("chosen_k"),
        lit(model.silhouette).alias("silhouette"),
        lit(version).alias("model_version"),
    )
    results.store_clusters(warehouse, assignments, as_of)
    metric = create_single_row_df(warehouse.spark).select(
        lit(SILHOUETTE_METRIC).alias("metric_name"),
        lit(model.silhouette).alias("metric_value"),
        lit(None).alias("baseline_metric_value"),
    )
    _log_run(warehouse, StationClusterer.NAME, as_of, metric)
    return assignments


def restore_forecaster(
    warehouse: Warehouse,
    as_of: datetime,
    version: str,
    settings: TrainingSettings = DEFAULTS,
) -> None:
    """Train and save a forecaster if ``version`` has no saved model, e.g. after an import. No tables are modified."""
    if not warehouse.models.has(Forecaster, version):
        train, _ = load_demand_split(warehouse, as_of, settings)
        warehouse.models.save(Forecaster.fit(train, settings.forest), version)


def read_run_metrics(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return the metrics logged by the ``as_of`` run."""
    model_name = col("model_name")
    metric_name = col("metric_name")
    is_error_metric = (model_name == Forecaster.NAME) & metric_name.isin(
        *evaluation.ERROR_METRICS
    )
    is_silhouette = (model_name == StationClusterer.NAME) & (
        metric_name == SILHOUETTE_METRIC
    )
    run_metrics = warehouse.read(MODEL_RUNS).filter(
        (col("run_ts") == as_utc(as_of)) & (is_error_metric | is_silhouette)
    )
    version = lit(format_version(as_of)).alias("model_version")
    return run_metrics.select(
        model_name,
        metric_name,
        "run_ts",
        version,
        "metric_value",
        "baseline_metric_value",
    )


def load_demand_split(
    warehouse: Warehouse, as_of: datetime, settings: TrainingSettings = DEFAULTS
) -> tuple[DataFrame, DataFrame]:
    """Split the forecaster's features chronologically into non-empty train and test sets, dropping rows with nulls."""
    lookback_days = settings.demand_lookback_days
    hourly = read_hourly_by_any_key(
        warehouse,
        None if lookback_days is None else midnight_before(as_of, lookback_days),
    )
    features = stage(
        demand_features.build_demand_features(hourly, warehouse.read(STATIONS)).dropna()
    )
    cutoff = (
        demand_features.compute_split_cutoff(features, settings.test_fraction)
        .select(unix_seconds("cutoff_ts"))
        .first()[0]
    )
    if cutoff is None:
        matched_demand = with_station_id(hourly, warehouse.read(STATIONS))
        raise InsufficientDataError(
            "no recent hourly demand"
            if matched_demand.isEmpty()
            else "no hourly row has all its lags yet"
        )
    before_cutoff = col("ts") < timestamp_seconds(lit(cutoff))
    if features.filter(before_cutoff).isEmpty():
        raise InsufficientDataError(
            "the chronological split leaves no rows to train on"
        )
    return features.filter(before_cutoff), features.filter(~before_cutoff)


def load_anomaly_features(
    warehouse: Warehouse, as_of: datetime, settings: TrainingSettings = DEFAULTS
) -> DataFrame:
    """Build features from recent snapshots, dropping rows with nulls. Raises if no rows remain."""
    recent_snapshots = _read_recent_snapshots(
        warehouse, as_of, settings.snapshot_lookback_days
    )
    features = stage(
        snapshot_features.build_snapshot_features(
            recent_snapshots, warehouse.read(STATIONS)
        ).dropna()
    )
    if features.isEmpty():
        raise InsufficientDataError(
            "no recent snapshots"
            if recent_snapshots.isEmpty()
            else "no snapshot has enough history yet"
        )
    return features


def score_anomalies(model: IsolationForest, features: DataFrame) -> DataFrame:
    """Return each row's anomaly score, outlier flag and severity. Scores are materialized so the model runs once."""
    scored = model.score(features).select(
        "station_id", "ts", "deviation_from_hist_avg", "anomaly_score"
    )
    return with_severity(stage(scored))


def load_usage_space(warehouse: Warehouse) -> UsageFeatureSpace:
    """Build the usage feature space for station clustering."""
    hourly = read_hourly_demand(warehouse)
    return UsageFeatureSpace.of(
        usage.build_usage_features(
            hourly, warehouse.read(TRIPS), warehouse.read(STATIONS)
        )
    )


def _read_recent_snapshots(
    warehouse: Warehouse, as_of: datetime, days: int
) -> DataFrame:
    snapshots = warehouse.read(
        SNAPSHOTS, during=[snapshot_features.get_lookback_period(as_of, days)]
    )
    return snapshot_features.filter_recent_snapshots(snapshots, as_of, days)


def _log_run(
    warehouse: Warehouse, model_name: str, as_of: datetime, metrics: DataFrame
) -> None:
    run_columns = {"model_name": lit(model_name), "run_ts": lit(as_utc(as_of))}
    results.store_metrics(warehouse, metrics.withColumns(run_columns))
