"""Queries that orchestrate multiple jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from spokeflow.plans import refresh
from spokeflow.plans.training import DEFAULTS, TrainingSettings
from spokeflow.queries import DEFAULT_AS_OF
from spokeflow.schemas import (
    BASE_TABLES,
    FEED_POLLS,
    INGESTED_TRIP_MONTHS,
    SNAPSHOTS,
    STATIONS,
    TRIP_ARCHIVES,
    TRIPS,
)
from spokeflow.storage.warehouse import Warehouse, read_table


def full_refresh(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    settings: TrainingSettings = DEFAULTS,
) -> DataFrame:
    """Load raw polls and archives, retrain the models, and return each station's resulting state."""
    warehouse = Warehouse.working_copy(spark, folder, *BASE_TABLES)
    polls = read_table(spark, folder, FEED_POLLS)
    archives = read_table(spark, folder, TRIP_ARCHIVES)
    refresh.refresh_all(warehouse, polls, archives, as_of, settings)
    return refresh.summarize_station_states(warehouse, as_of)


def concurrent_station_writes(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Run ingestion and backfill concurrently, and return the stations table with the job that last wrote each row."""
    warehouse = Warehouse.working_copy(
        spark, folder, INGESTED_TRIP_MONTHS, STATIONS, TRIPS, SNAPSHOTS
    )
    existing_stations = read_table(spark, folder, STATIONS).select(
        "station_id", lit(True).alias("was_stored")
    )
    polls = read_table(spark, folder, FEED_POLLS)
    archives = read_table(spark, folder, TRIP_ARCHIVES)
    refresh.load_concurrently(warehouse, polls, archives, as_of)
    written_by = when(col("poll_id").isNotNull(), "ingest").when(
        col("was_stored").isNull(), "backfill"
    )
    updated_stations = warehouse.table(STATIONS).read(provenance=True)
    return updated_stations.join(existing_stations, "station_id", "left").select(
        *STATIONS.columns, written_by.alias("written_by")
    )
