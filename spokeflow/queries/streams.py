"""Streaming queries. Each replays a stored table in several batches, restarting the stream between them."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from spokeflow import schemas
from spokeflow.operators.demand_features import LAGS
from spokeflow.periods import format_version
from spokeflow.plans import backfill, ingest, training
from spokeflow.plans.training import DEFAULTS, TrainingSettings
from spokeflow.queries import DEFAULT_AS_OF
from spokeflow.schemas import (
    FEED_POLLS,
    SNAPSHOTS,
    STATIONS,
    TRIP_ARCHIVES,
    TRIP_ROWS,
    TRIPS,
)
from spokeflow.session import run_concurrently
from spokeflow.storage.table import FileLimits
from spokeflow.storage.warehouse import Warehouse, read_table
from spokeflow.streaming import polls, rides, snapshots
from spokeflow.streaming.replay import replay


def stream_status_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the polls and return the inserted snapshots with their source poll IDs."""
    warehouse = Warehouse.working_copy(spark, folder, STATIONS, SNAPSHOTS)
    start_stream = partial(polls.ingest_status, warehouse)
    replay(read_table(spark, folder, FEED_POLLS), FEED_POLLS, ["poll_id"], start_stream)
    return (
        warehouse.table(SNAPSHOTS)
        .read(provenance=True)
        .filter(col("poll_id").isNotNull())
    )


def snapshot_table_upkeep(
    spark: SparkSession,
    folder: str,
    limits: FileLimits = FileLimits(),
    batches: int = 12,
) -> DataFrame:
    """Stream many small batches with automatic compaction and return snapshot and small-file counts per day."""
    warehouse = Warehouse.working_copy(spark, folder)
    warehouse.start_from(folder, (STATIONS, SNAPSHOTS))
    start_stream = partial(polls.ingest_status, warehouse, limits=limits)
    replay(
        read_table(spark, folder, FEED_POLLS),
        FEED_POLLS,
        ["poll_id"],
        start_stream,
        batches,
    )
    return ingest.summarize_snapshot_partitions(warehouse, limits)


def stream_station_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert stations from a stream of polls and return the resulting stations table."""
    warehouse = Warehouse.working_copy(spark, folder, STATIONS)
    start_stream = partial(polls.upsert_stations, warehouse)
    replay(read_table(spark, folder, FEED_POLLS), FEED_POLLS, ["poll_id"], start_stream)
    return warehouse.read(STATIONS)


def stream_live_forecast(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Stream the polls and return the latest prediction per station and hour from a forecaster trained at ``as_of``."""
    warehouse = Warehouse.working_copy(spark, folder, STATIONS, SNAPSHOTS, TRIPS)
    version = format_version(as_of)
    training.restore_forecaster(warehouse, as_of, version, settings)
    forecast = polls.LiveForecast(warehouse, version)
    replay(
        read_table(spark, folder, FEED_POLLS), FEED_POLLS, ["poll_id"], forecast.start
    )
    predictions = warehouse.table(schemas.PREDICTIONS).read(provenance=True)
    return predictions.select(
        "station_id",
        "target_ts",
        "model_version",
        "generated_at",
        "hist_avg_hour_dow",
        *LAGS,
        "predicted_value",
    )


def stream_latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all snapshots out of order and return the latest status of each station."""
    warehouse = Warehouse.working_copy(spark, folder)
    hash_order = [xxhash64(*SNAPSHOTS.key).alias("scramble")]
    start_stream = partial(snapshots.maintain_status_board, warehouse)
    replay(read_table(spark, folder, SNAPSHOTS), SNAPSHOTS, hash_order, start_stream)
    return warehouse.read(schemas.STATUS_BOARD)


def stream_anomaly_features(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all snapshots and compute their anomaly features incrementally from each station's history."""
    warehouse = Warehouse.working_copy(spark, folder, STATIONS)
    replay(
        read_table(spark, folder, SNAPSHOTS),
        SNAPSHOTS,
        ["ts"],
        partial(snapshots.describe_snapshots, warehouse),
    )
    return warehouse.read(schemas.SNAPSHOT_FEATURES)


def stream_trip_archives(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the archives and return the inserted rides with their source archive IDs."""
    warehouse = Warehouse.working_copy(
        spark, folder, schemas.INGESTED_TRIP_MONTHS, STATIONS, TRIPS
    )
    start_stream = partial(rides.load_archives, warehouse, now=lambda: as_of)
    replay(
        read_table(spark, folder, TRIP_ARCHIVES),
        TRIP_ARCHIVES,
        ["archive_id"],
        start_stream,
    )
    return (
        warehouse.table(TRIPS)
        .read(provenance=True)
        .filter(col("archive_id").isNotNull())
    )


def guarded_archive_load(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run the backfill and the stream independently with constraints enforced; return outcome counts per archive."""
    archives = read_table(spark, folder, TRIP_ARCHIVES)
    batch_warehouse, stream_warehouse = (
        Warehouse.working_copy(
            spark, folder, schemas.INGESTED_TRIP_MONTHS, STATIONS, TRIPS
        )
        for _ in range(2)
    )
    stream_warehouse.table(TRIPS).copy_from(batch_warehouse.table(TRIPS))
    start_stream = partial(
        rides.load_archives, stream_warehouse, now=lambda: as_of, guarded=True
    )
    load_jobs = [
        partial(backfill.backfill, batch_warehouse, archives, as_of, guarded=True),
        partial(replay, archives, TRIP_ARCHIVES, ["archive_id"], start_stream),
    ]
    run_concurrently(spark, load_jobs)
    return batch_warehouse.read(schemas.ARCHIVE_LOADS).union(
        stream_warehouse.read(schemas.ARCHIVE_LOADS)
    )


def stream_hourly_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the incoming ride records and return the resulting hourly demand table."""
    warehouse = Warehouse.working_copy(spark, folder, STATIONS, TRIPS)
    start_stream = partial(rides.maintain_hourly_demand, warehouse)
    replay(read_table(spark, folder, TRIP_ROWS), TRIP_ROWS, TRIP_ROWS.key, start_stream)
    return warehouse.read(schemas.HOURLY_DEMAND)
