"""Ingest live feed polls: validate each poll, refresh the stations, then write the new snapshots.

A short code is permanently assigned to the first station that used it. The code owners table persists
this mapping, so validation results do not depend on how polls are split into runs or micro-batches.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from spokeflow.functions import clock
from spokeflow.operators import gates, keyed, stations
from spokeflow.schemas import (
    CODE_OWNERS,
    POLL_LOG,
    REJECTED_INFORMATION,
    SNAPSHOTS,
    STATIONS,
)
from spokeflow.session import run_concurrently
from spokeflow.sources import feeds
from spokeflow.storage.scratch import scratch_scope, stage, staged
from spokeflow.storage.table import FileLimits
from spokeflow.storage.warehouse import Warehouse


def ingest_polls(
    warehouse: Warehouse, polls: DataFrame, limits: FileLimits = FileLimits()
) -> None:
    """Ingest polls in ``poll_id`` order. Rejected polls are recorded in the poll log with their reason.

    Every run adds files, so it ends by compacting the daily partitions with more small files than ``limits`` allow.
    """
    with scratch_scope():
        ingest_parsed(
            warehouse, stage(feeds.parse_polls(feeds.deduplicate_polls(polls))), limits
        )


def ingest_parsed(
    warehouse: Warehouse, parsed_polls: DataFrame, limits: FileLimits = FileLimits()
) -> DataFrame:
    """Ingest polls that are already deduplicated, parsed and staged, and return the accepted ones.

    Validation depends on the stations table, which ingestion modifies, so results are logged before
    any other write and reused on retry. Stations are written next, so that no snapshot references a
    missing station. Status reports are deduplicated by station and timestamp, keeping the first.
    """
    poll_log = warehouse.table(POLL_LOG)
    with warehouse.table(STATIONS).writing(), scratch_scope():
        errors = gates.find_information_errors(
            parsed_polls, read_code_owners(warehouse)
        )
        poll_log.insert_absent(
            gates.validate_polls(parsed_polls, errors, warehouse.read(STATIONS))
        )
        validation_results = poll_log.read_beside(parsed_polls)
        _store_stations(
            warehouse,
            parsed_polls.join(
                validation_results.filter(~col("information_passed")),
                "poll_id",
                "left_anti",
            ),
        )

    accepted = parsed_polls.join(
        validation_results.filter(~col("accepted")), "poll_id", "left_anti"
    )
    status_reports = feeds.station_status(accepted)
    deduplicated = keyed.first_per_key(
        status_reports,
        SNAPSHOTS.key,
        ["poll_id", "position"],
        list(SNAPSHOTS.stored_columns),
    )
    with staged(deduplicated) as snapshots:
        warehouse.table(SNAPSHOTS).insert_absent(snapshots)
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.table(spec).compact, limits)
            for spec in (SNAPSHOTS, POLL_LOG)
        ],
    )
    return accepted


def refresh_stations(warehouse: Warehouse, polls: DataFrame) -> None:
    """Ingest only the station information from the polls, quarantining documents that fail validation."""
    with warehouse.table(STATIONS).writing(), scratch_scope():
        parsed_polls = stage(feeds.parse_polls(polls).drop("status"))
        errors = gates.find_information_errors(
            parsed_polls, read_code_owners(warehouse)
        )
        warehouse.table(REJECTED_INFORMATION).insert_absent(errors)
        _store_stations(warehouse, parsed_polls.join(errors, "poll_id", "left_anti"))


def read_code_owners(warehouse: Warehouse) -> DataFrame:
    """Return the mapping from every current or former ``short_name`` to its ``station_id``."""
    return stations.with_former_codes(
        warehouse.read(STATIONS), warehouse.read(CODE_OWNERS)
    )


def summarize_accepted_polls(warehouse: Warehouse) -> DataFrame:
    """Return the number of status reports received and inserted for each accepted poll."""
    snapshots = warehouse.table(SNAPSHOTS).read(provenance=True)
    inserted_counts = snapshots.groupBy("poll_id").agg(count("*").alias("inserted"))
    accepted = (
        warehouse.read(POLL_LOG)
        .filter("accepted")
        .select("poll_id", "feed_name", "offered")
    )
    return accepted.join(inserted_counts, "poll_id", "left").fillna({"inserted": 0})


def summarize_snapshot_partitions(
    warehouse: Warehouse, limits: FileLimits = FileLimits()
) -> DataFrame:
    """Return snapshot statistics and the number of small files for each UTC date."""
    table = warehouse.table(SNAPSHOTS)
    small_file_count = (
        count_if(col("bytes") < limits.small_bytes).cast("int").alias("small_files")
    )
    by_date = table.read().groupBy(clock.utc_date("ts").alias("date"))
    daily_stats = by_date.agg(
        count("*").alias("snapshots"),
        count_distinct("station_id").alias("stations"),
        F.sum("num_bikes_available").alias("bikes"),
        F.sum("num_docks_available").alias("docks"),
    )
    return daily_stats.join(
        table.files().groupBy(col("day").alias("date")).agg(small_file_count), "date"
    )


def _store_stations(warehouse: Warehouse, valid_polls: DataFrame) -> None:
    """Merge the latest listings into the stations table, first recording the codes that the merge could overwrite."""
    station_info = feeds.extract_station_information(valid_polls)
    warehouse.table(CODE_OWNERS).insert_absent(
        stations.with_former_codes(station_info, warehouse.read(STATIONS))
    )
    with staged(stations.get_latest_listings(station_info)) as listings:
        warehouse.table(STATIONS).merge(listings, stations.with_listings)
