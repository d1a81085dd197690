"""Queries that parse, validate and ingest live feed polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import gates
from spokeflow.operators.stations import with_former_codes
from spokeflow.plans import hourly, ingest, placeholders
from spokeflow.schemas import (
    CODE_OWNERS,
    FEED_POLLS,
    HOURLY_DEMAND,
    SNAPSHOTS,
    STATIONS,
    TRIPS,
)
from spokeflow.sources import feeds
from spokeflow.storage.scratch import stage
from spokeflow.storage.warehouse import Warehouse, read_table


def feed_catalog(spark: SparkSession, folder: str, language: str = "en") -> DataFrame:
    """Return the URL of each named feed in every discovery document."""
    return feeds.feed_catalog(read_table(spark, folder, FEED_POLLS), language)


def read_station_information(spark: SparkSession, folder: str) -> DataFrame:
    """Return all entries from well-formed station information documents."""
    return feeds.extract_station_information(_read_distinct_parsed_polls(spark, folder))


def read_station_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return all reports from parseable status documents, with feed defaults applied and before validation."""
    return feeds.station_status(_read_distinct_parsed_polls(spark, folder))


def station_feed_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each poll's station information and return the result with any failure reason."""
    return gates.validate_information(
        _read_parsed_polls(spark, folder), _read_code_owners(spark, folder)
    )


def status_quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each poll's station status and return the result with any failure reason."""
    return gates.validate_status(_read_parsed_polls(spark, folder))


def poll_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run ingestion and return whether each poll would be accepted, with any rejection reason."""
    parsed_polls = stage(_read_distinct_parsed_polls(spark, folder))
    stations = read_table(spark, folder, STATIONS)
    return gates.validate_polls(
        parsed_polls,
        gates.find_information_errors(parsed_polls, _read_code_owners(spark, folder)),
        stations,
    )


def upsert_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all valid station information and return the stations table."""
    warehouse = Warehouse.working_copy(spark, folder, STATIONS)
    ingest.refresh_stations(warehouse, read_table(spark, folder, FEED_POLLS))
    return warehouse.read(STATIONS)


def ingest_live_status(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all polls and return the snapshots table."""
    return _build_ingested_warehouse(spark, folder).read(SNAPSHOTS)


def append_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest all polls and return the number of reports received and inserted for each accepted poll."""
    return ingest.summarize_accepted_polls(_build_ingested_warehouse(spark, folder))


def merge_placeholder_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Merge placeholders into live stations by short code and return all stations with their history row counts."""
    warehouse = Warehouse.working_copy(spark, folder, TRIPS)
    warehouse.start_from(
        folder, {STATIONS, *placeholders.HISTORY_COUNT_COLUMNS} - {HOURLY_DEMAND}
    )
    hourly.rebuild_hourly(warehouse)
    placeholders.merge_placeholders(warehouse, read_table(spark, folder, FEED_POLLS))
    return placeholders.count_station_history(warehouse)


def _read_code_owners(spark: SparkSession, folder: str) -> DataFrame:
    return with_former_codes(
        read_table(spark, folder, STATIONS), Warehouse(spark, folder).read(CODE_OWNERS)
    )


def _read_parsed_polls(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.parse_polls(read_table(spark, folder, FEED_POLLS))


def _read_distinct_parsed_polls(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.parse_polls(
        feeds.deduplicate_polls(read_table(spark, folder, FEED_POLLS))
    )


def _build_ingested_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.working_copy(spark, folder, STATIONS, SNAPSHOTS)
    ingest.ingest_polls(warehouse, read_table(spark, folder, FEED_POLLS))
    return warehouse
