"""Live scoring: predict each station's net flow for the next hour using a saved forecaster."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spokeflow.errors import ModelNotFoundError
from spokeflow.models.forecaster import Forecaster
from spokeflow.operators.live_features import build_features_from_means, get_lag_periods
from spokeflow.periods import as_utc, next_full_hour
from spokeflow.plans import seasons, versions
from spokeflow.plans.results import store_predictions
from spokeflow.schemas import PREDICTIONS, SNAPSHOTS, STATIONS
from spokeflow.storage.scratch import staged
from spokeflow.storage.warehouse import Warehouse


def predict_live(
    warehouse: Warehouse, as_of: datetime, version: str | None = None
) -> DataFrame:
    """Score every station that has a capacity, by default with the served version. Returns the rows written."""
    version = get_served_forecast_version(warehouse) if version is None else version
    predictions = warehouse.models.load(Forecaster, version).predict(
        load_live_features(warehouse, as_of)
    )
    with staged(
        predictions.withColumn("model_version", lit(version))
    ) as staged_predictions:
        store_predictions(warehouse, staged_predictions, as_of)
    is_current_run = (
        (col("model_version") == version)
        & (col("target_ts") == next_full_hour(as_of))
        & (col("generated_at") == as_utc(as_of))
        & col("lag_1h").isNotNull()
    )
    return (
        warehouse.table(PREDICTIONS)
        .read(provenance=True)
        .filter(is_current_run)
        .select(*PREDICTIONS.columns)
    )


def get_served_forecast_version(warehouse: Warehouse) -> str:
    """Return the model version that most recently wrote a prediction."""
    if served := versions.get_served_version(warehouse.table(PREDICTIONS)):
        return served.model_version
    raise ModelNotFoundError(
        "no forecaster has written a prediction yet; train the models first"
    )


def load_live_features(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Build forecaster features at ``as_of`` from the seasonal totals and the snapshot partitions needed for lags."""
    snapshots = warehouse.read(SNAPSHOTS, during=get_lag_periods(as_of, as_of))
    return build_features_from_means(
        warehouse.read(STATIONS),
        snapshots,
        seasons.load_seasonal_means(warehouse, as_of, as_of),
        as_of,
    )
