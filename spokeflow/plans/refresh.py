"""Orchestrate multiple jobs as a single pipeline run."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokeflow.operators import current
from spokeflow.operators.demand import with_station_id
from spokeflow.periods import Clock, next_full_hour, format_version
from spokeflow.plans import backfill, ingest, scoring, training
from spokeflow.schemas import (
    ANOMALY_FLAGS,
    PREDICTIONS,
    SNAPSHOTS,
    STATION_CLUSTERS,
    STATIONS,
    TRIPS,
)
from spokeflow.session import run_concurrently
from spokeflow.storage.warehouse import Warehouse


def refresh_all(
    warehouse: Warehouse,
    polls: DataFrame,
    archives: DataFrame,
    as_of: datetime,
    settings: training.TrainingSettings = training.DEFAULTS,
    now: Clock | None = None,
) -> None:
    """Run ingestion, backfill, training and scoring in sequence, so each step sees the previous step's writes."""
    ingest.ingest_polls(warehouse, polls)
    backfill.backfill(warehouse, archives, as_of)
    version = training.train_all(warehouse, as_of, settings, now)
    scoring.predict_live(warehouse, as_of, version)


def load_concurrently(
    warehouse: Warehouse, polls: DataFrame, archives: DataFrame, as_of: datetime
) -> None:
    """Run live ingestion and the backfill concurrently.

    Both write to the stations table and retry with backoff on a write conflict. Hourly demand
    is rebuilt after both finish, so it uses the final owner of every short code.
    """
    load_tasks = [
        lambda: ingest.ingest_polls(warehouse, polls),
        lambda: backfill.load_missing_months(warehouse, archives, as_of),
    ]
    _, record_counts = run_concurrently(warehouse.spark, load_tasks)
    backfill.finalize_months(warehouse, record_counts, as_of)


def summarize_station_states(warehouse: Warehouse, as_of: datetime) -> DataFrame:
    """Return each station's latest bike availability, departure count and model results from the ``as_of`` run."""
    is_run_version = col("model_version") == format_version(as_of)
    latest_status = current.get_latest_status(warehouse.read(SNAPSHOTS))
    departures = (
        warehouse.read(TRIPS)
        .groupBy(col("start_station_id").alias("short_name"))
        .count()
    )
    live_forecasts = warehouse.read(PREDICTIONS).filter(
        is_run_version & (col("target_ts") == next_full_hour(as_of))
    )
    flags = current.get_latest_flags(
        warehouse.read(ANOMALY_FLAGS).filter(is_run_version)
    )
    clusters = warehouse.read(STATION_CLUSTERS).filter(is_run_version)
    stations = warehouse.read(STATIONS)
    return (
        stations.select("station_id", "name", "capacity")
        .join(
            latest_status.select(
                "station_id", col("ts").alias("latest_ts"), "num_bikes_available"
            ),
            "station_id",
            "left",
        )
        .join(
            with_station_id(departures, stations).toDF(
                "station_id", "total_departures"
            ),
            "station_id",
            "left",
        )
        .join(
            live_forecasts.select("station_id", "predicted_value"), "station_id", "left"
        )
        .join(
            flags.select("station_id", "risk_type", "severity_score"),
            "station_id",
            "left",
        )
        .join(clusters.select("station_id", "cluster_label"), "station_id", "left")
        .fillna({"total_departures": 0})
    )
