"""Backfill the monthly ride archives that are not yet recorded in the ingestion ledger."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, isnull, lit, when

from spokeflow.functions.constants import nested_literal
from spokeflow.operators import deliveries, stations
from spokeflow.periods import MonthRange, as_utc
from spokeflow.plans.hourly import rebuild_hourly
from spokeflow.schemas import (
    ARCHIVE_LOADS,
    INGESTED_TRIP_MONTHS,
    REJECTED_ARCHIVES,
    REJECTED_FILES,
    REJECTED_RIDES,
    STATIONS,
    TRIPS,
    UNPLACED_CODES,
)
from spokeflow.session import create_single_row_df, run_concurrently
from spokeflow.sources import archives as zips
from spokeflow.sources import ride_files
from spokeflow.sources.ride_records import UNEXPECTED_COLUMNS
from spokeflow.storage.scratch import scratch_scope, stage, staged
from spokeflow.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

# The two archive loaders and the order in which each processes files.
BACKFILL, STREAM = "backfill", "stream"
FILE_ORDERS = {BACKFILL: deliveries.ARCHIVE_ORDER, STREAM: deliveries.LANDING_ORDER}


def backfill(
    warehouse: Warehouse,
    archives: DataFrame,
    as_of: datetime,
    lookback_months: int = deliveries.LOOKBACK_MONTHS,
    time_zone: str = "UTC",
    guarded: bool = False,
) -> dict[str, int]:
    """Load the missing months, rebuild their hourly demand and return the number of records read per month.

    If ``guarded``, rides that reference an unknown station are quarantined; see :func:`store_archives`.
    """
    record_counts = load_missing_months(
        warehouse, archives, as_of, lookback_months, time_zone, guarded
    )
    finalize_months(warehouse, record_counts, as_of)
    return record_counts


def load_missing_months(
    warehouse: Warehouse,
    archives: DataFrame,
    as_of: datetime,
    lookback_months: int = deliveries.LOOKBACK_MONTHS,
    time_zone: str = "UTC",
    guarded: bool = False,
) -> dict[str, int]:
    """Write placeholder stations and rides (backfill phase 1). Months with a rejected archive are deferred."""
    plan = deliveries.plan_backfill_months(
        archives, warehouse.read(INGESTED_TRIP_MONTHS), as_of, lookback_months
    )
    missing_months = {
        row.yyyymm for row in plan.filter("missing").select("yyyymm").collect()
    }
    if not missing_months:
        return {}
    with scratch_scope():
        unpacked = zips.unpack(zips.of_months(archives, missing_months), time_zone)
        valid_months = sorted(
            missing_months - quarantine_archives(warehouse, unpacked.verdicts)
        )
        accepted = zips.Unpacked(
            *(df.filter(col("yyyymm").isin(valid_months)) for df in unpacked)
        )
        store_archives(warehouse, BACKFILL, accepted, as_of, guarded)
        return dict.fromkeys(valid_months, 0) | dict(
            accepted.records.groupBy("yyyymm").count().collect()
        )


def store_archives(
    warehouse: Warehouse,
    loader: str,
    unpacked: zips.Unpacked,
    as_of: datetime,
    guarded: bool,
) -> None:
    """Write the placeholder stations and then the new rides from the valid archives.

    If ``guarded``, records with an unknown station code are quarantined along with incomplete ones, and
    each archive's record counts per outcome are written to the archive loads table.
    """
    file_order = FILE_ORDERS[loader]
    add_placeholders(warehouse, unpacked.records, file_order, as_of)
    if not guarded:
        add_rides(warehouse, unpacked.records, file_order)
        return
    with _validate_then_store(warehouse, unpacked.records, file_order) as classified:
        outcome_counts = deliveries.count_outcomes_per_archive(
            classified, unpacked.verdicts.filter("passed")
        )
        warehouse.table(ARCHIVE_LOADS).insert_absent(
            outcome_counts.withColumn("loader", lit(loader))
        )


def finalize_months(
    warehouse: Warehouse, record_counts: Mapping[str, int], as_of: datetime
) -> None:
    """Rebuild hourly demand and mark the months as loaded (backfill phase 2).

    The ledger is updated last, so a month counts as missing until it is fully processed.
    """
    if not record_counts:
        return
    rebuild_hourly(warehouse, MonthRange.spanning(record_counts))
    counts_map = nested_literal(dict(record_counts), "map<string, bigint>")
    mark_loaded(
        warehouse,
        create_single_row_df(warehouse.spark).select(
            explode(counts_map).alias("yyyymm", "row_count")
        ),
        as_of,
    )
    log.info("loaded months and their records: %s", record_counts)


def quarantine_archives(
    warehouse: Warehouse, validation_results: DataFrame
) -> set[str]:
    """Record the rejected archives with their rejection reason and return the affected months."""
    rejected = validation_results.filter(~col("passed"))
    counts_by_month = dict(rejected.groupBy("yyyymm").count().collect())
    if counts_by_month:
        warehouse.table(REJECTED_ARCHIVES).upsert(rejected)
        log.warning(
            "refused archives per month: %s; see %s",
            counts_by_month,
            REJECTED_ARCHIVES.name,
        )
    return set(counts_by_month)


def read_ride_files(
    warehouse: Warehouse, folder: str, time_zone: str = "UTC"
) -> DataFrame:
    """Read records from a folder of extracted exports. Files with a header mismatch are recorded and skipped."""
    irregular_files = ride_files.inspect_files(warehouse.spark, folder)
    rejected = irregular_files.filter("refused")
    if count := rejected.count():
        warehouse.table(REJECTED_FILES).upsert(
            rejected.withColumn("reason", lit(UNEXPECTED_COLUMNS))
        )
        log.warning("refused %d files; see %s", count, REJECTED_FILES.name)
    return ride_files.read_records(warehouse.spark, folder, irregular_files, time_zone)


def add_placeholders(
    warehouse: Warehouse, records: DataFrame, file_order: Sequence[str], as_of: datetime
) -> DataFrame:
    """Insert a placeholder station for each unknown short code that has a name, and record the ineligible codes.

    Existing stations are not modified. Returns all candidate placeholders, with a ``reason`` for the rejected ones.
    """
    table = warehouse.table(STATIONS)
    with staged(
        stations.extract_station_codes(records, file_order)
    ) as codes, table.writing():
        placeholders = stage(stations.build_placeholders(codes, table.read(), as_of))
        table.append(placeholders.filter(isnull("reason")))
    rejected = placeholders.filter(isnotnull("reason"))
    if count := rejected.count():
        warehouse.table(UNPLACED_CODES).insert_absent(rejected)
        log.warning(
            "%d unknown short codes got no placeholder; see %s",
            count,
            UNPLACED_CODES.name,
        )
    return placeholders


def add_rides(
    warehouse: Warehouse, records: DataFrame, file_order: Sequence[str]
) -> None:
    """Insert new rides, deduplicated to their first complete record, and quarantine the incomplete records."""
    incomplete = deliveries.get_quarantine_records(
        records, file_order, deliveries.missing_field_reason()
    )
    write_tasks = [
        lambda: warehouse.table(REJECTED_RIDES).insert_absent(incomplete),
        lambda: warehouse.table(TRIPS).insert_absent(
            deliveries.deduplicate_rides(records, file_order)
        ),
    ]
    run_concurrently(warehouse.spark, write_tasks)


def validate_and_load(
    warehouse: Warehouse, records: DataFrame, as_of: datetime
) -> DataFrame:
    """Load the records that pass every integrity check, and return all input records with their ``outcome``."""
    add_placeholders(warehouse, records, deliveries.FILE_ORDER, as_of)
    with _validate_then_store(warehouse, records, deliveries.FILE_ORDER) as classified:
        return classified


@contextmanager
def _validate_then_store(
    warehouse: Warehouse, records: DataFrame, file_order: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the records with their ``outcome``, then append those marked as inserted on a successful exit.

    Invalid records are quarantined and the ``with`` block runs before any ride is written, because
    after that write a retry would classify the same rides as duplicates.
    """
    trips = warehouse.table(TRIPS)
    quarantine = warehouse.table(REJECTED_RIDES)
    outcome = col("outcome")
    with trips.writing():
        known_stations = warehouse.table(STATIONS).read(provenance=True)
        classified = stage(
            deliveries.with_outcomes(
                records, file_order, trips.read(), known_stations, quarantine.read()
            )
        )
        violation = when(
            outcome.isin(deliveries.NOT_NULL, deliveries.FOREIGN_KEY), outcome
        )
        quarantine.insert_absent(
            deliveries.get_quarantine_records(classified, file_order, violation)
        )
        yield classified
        trips.append(classified.filter(outcome == deliveries.INSERTED))


def mark_loaded(warehouse: Warehouse, row_counts: DataFrame, as_of: datetime) -> None:
    """Upsert months (``yyyymm``, ``row_count``) into the ingestion ledger."""
    warehouse.table(INGESTED_TRIP_MONTHS).upsert(
        row_counts.withColumn("loaded_at", lit(as_utc(as_of)))
    )


def merge_delivery(warehouse: Warehouse, records: DataFrame) -> None:
    """Insert rides from already parsed records and rebuild hourly demand for the delivered months."""
    first_month, last_month = records.agg(F.min("yyyymm"), F.max("yyyymm")).first()
    if first_month is not None:
        add_rides(warehouse, records, deliveries.FILE_ORDER)
        rebuild_hourly(warehouse, MonthRange.spanning([first_month, last_month]))
