"""Upsert model results: rows with a matching key are replaced and all other rows are preserved."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from spokeflow.periods import as_utc
from spokeflow.schemas import ANOMALY_FLAGS, MODEL_RUNS, PREDICTIONS, STATION_CLUSTERS
from spokeflow.storage.warehouse import Warehouse


def store_predictions(
    warehouse: Warehouse, predictions: DataFrame, as_of: datetime
) -> None:
    """Upsert forecasts with ``generated_at`` set to ``as_of``, rewriting only their version and target days."""
    warehouse.table(PREDICTIONS).upsert(
        predictions.withColumn("generated_at", lit(as_utc(as_of)))
    )


def store_flags(warehouse: Warehouse, flags: DataFrame) -> None:
    """Upsert risk flags. Nothing is written if ``flags`` is empty."""
    warehouse.table(ANOMALY_FLAGS).upsert(flags)


def store_clusters(
    warehouse: Warehouse, assignments: DataFrame, as_of: datetime
) -> None:
    """Upsert cluster assignments with ``computed_at`` set to ``as_of``."""
    warehouse.table(STATION_CLUSTERS).upsert(
        assignments.withColumn("computed_at", lit(as_utc(as_of)))
    )


def store_metrics(warehouse: Warehouse, metrics: DataFrame) -> None:
    """Upsert metrics, one row per model, run and metric. A null baseline overwrites an existing value."""
    warehouse.table(MODEL_RUNS).upsert(metrics)
