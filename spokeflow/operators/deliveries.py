"""Ride record deliveries: backfill planning, validation, deduplication and reconciliation with stored rides."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    shiftright,
    struct,
    when,
    xxhash64,
)

from spokeflow.functions import clock
from spokeflow.operators import bloom, keyed
from spokeflow.periods import MonthRange
from spokeflow.schemas import RIDE_FIELDS, TRIP_ROWS, TRIPS
from spokeflow.sources import archives
from spokeflow.storage.scratch import stage

LOOKBACK_MONTHS = 12
REQUIRED_FIELDS = ("ride_id", "started_at", "ended_at")
STATION_CODE_COLUMNS = ("start_station_id", "end_station_id")

OUTCOMES = NOT_NULL, DUPLICATE, FOREIGN_KEY, INSERTED = (
    "not_null",
    "duplicate",
    "foreign_key",
    "inserted",
)

# Sort keys for the files in a delivery. Records within a file are ordered by ``row_no``.
ARCHIVE_ORDER = ("yyyymm", "archive_id", "member")
LANDING_ORDER = ("archive_id", "member")
FILE_ORDER = ("yyyymm", "file_name")

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def plan_backfill_months(
    objects: DataFrame,
    ledger: DataFrame,
    as_of: datetime,
    lookback_months: int = LOOKBACK_MONTHS,
) -> DataFrame:
    """Return one row per full lookback month before ``as_of``, marked ``missing`` if it has archives but no ledger row.

    Load status comes from the ledger rather than the stored rides, because exports cross month boundaries.
    """
    months = MonthRange.before(as_of, lookback_months)
    start = add_months(lit(months.start.date()), col("id").cast("int"))
    calendar = objects.sparkSession.range(lookback_months, numPartitions=1).select(
        clock.month_label(start).alias("yyyymm"),
        start.alias("month_start"),
        add_months(start, 1).alias("month_end"),
    )
    return (
        calendar.join(
            archives.available_months(archives.of_months(objects, months.labels)),
            "yyyymm",
            "left",
        )
        .join(ledger.select("yyyymm", lit(True).alias("loaded")), "yyyymm", "left")
        .fillna({"archives": 0, "loaded": False})
        .withColumn("missing", (col("archives") > 0) & ~col("loaded"))
    )


def filter_complete_records(records: DataFrame) -> DataFrame:
    """Return the records that have a ride id, a start time and an end time."""
    return records.dropna(subset=list(REQUIRED_FIELDS))


def missing_field_reason() -> Column:
    """Return a message naming the first missing required field, or null if the record is complete."""
    return coalesce(
        *[when(col(name).isNull(), f"no {name}") for name in REQUIRED_FIELDS]
    )


def get_quarantine_records(
    records: DataFrame, file_order: Sequence[str], reason: Column
) -> DataFrame:
    """Return the records with a non-null quarantine ``reason``, deduplicated and tagged with their ``origin``."""
    invalid = records.filter(reason.isNotNull())
    invalid = invalid.select(
        _origin(file_order).alias("origin"),
        "row_no",
        reason.alias("reason"),
        *RIDE_FIELDS,
    )
    return invalid.dropDuplicates(["origin", "row_no"])


def with_outcomes(
    rows: DataFrame,
    file_order: Sequence[str],
    trips: DataFrame,
    stations: DataFrame,
    quarantined: DataFrame,
) -> DataFrame:
    """Deduplicate delivered records and add an ``outcome``: the first rule violated, or ``inserted`` if none.

    A record is a ``duplicate`` if its ride is already stored or appears in an earlier inserted record, so a
    rejected record never blocks a valid one. A record quarantined for an unknown station code stays
    rejected, even if the code has since become known.
    """
    key = [*file_order, "row_no"]
    rejected = quarantined.filter(col("reason") == FOREIGN_KEY).selectExpr(
        "origin", "row_no", "true AS dangling"
    )
    records = _deduplicate_records(rows, file_order).withColumn(
        "origin", _origin(file_order)
    )
    records = records.join(rejected, ["origin", "row_no"], "left")
    unresolved_codes = stage(_find_unresolved_codes(rows, stations, file_order[0]))
    for code_column in STATION_CODE_COLUMNS:
        is_unknown = col("doubt") & ~(
            col("known_from") <= col(file_order[0])
        ).eqNullSafe(True)
        records = records.join(
            unresolved_codes.withColumnRenamed("short_name", code_column),
            code_column,
            "left",
        )
        records = records.withColumn("dangling", col("dangling") | is_unknown).drop(
            "doubt", "known_from"
        )
    is_orphan = col("dangling").eqNullSafe(True)
    position = struct(*key)

    rides = filter_complete_records(records).groupBy("ride_id")
    rides = rides.agg(
        F.min(when(~is_orphan, position)).alias("first_valid"),
        count("*").alias("records"),
    )
    # Only repeated or already stored rides can have duplicates, so the lookup is limited to those few.
    repeated_rides = rides.filter(col("records") > 1).drop("records")
    stored_rides = bloom.bloom_filter_keys(
        trips, rows, TRIPS.key, rows.count()
    ).withColumn("stored", lit(True))
    outcome = (
        when(missing_field_reason().isNotNull(), NOT_NULL)
        .when(col("stored") | (col("first_valid") < position), DUPLICATE)
        .when(is_orphan, FOREIGN_KEY)
        .otherwise(INSERTED)
    )
    ride_lookup = stage(repeated_rides.join(stored_rides, "ride_id", "full"))
    return records.join(ride_lookup, "ride_id", "left").select(
        *rows.columns, outcome.alias("outcome")
    )


def count_outcomes_per_archive(
    outcomes: DataFrame, loaded_archives: DataFrame
) -> DataFrame:
    """Return each loaded archive with its month and its record count per outcome."""
    count_exprs = {
        f"{outcome}_rows": count_if(col("outcome") == outcome) for outcome in OUTCOMES
    }
    counts = outcomes.groupBy("archive_id").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return (
        loaded_archives.select("archive_id", "yyyymm")
        .join(counts, "archive_id", "left")
        .fillna(0, list(count_exprs))
    )


def deduplicate_rides(records: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Return the first complete record for each ride, keeping only the columns of the trips table."""
    output_columns = [name for name in TRIPS.stored_columns if name in records.columns]
    return keyed.first_per_key(
        filter_complete_records(records),
        TRIPS.key,
        [*file_order, "row_no"],
        output_columns,
    )


def count_records_per_month(rows: DataFrame) -> DataFrame:
    """Return the ``row_count`` of each delivered month. Redelivered records are counted once."""
    return (
        rows.select(*TRIP_ROWS.key)
        .distinct()
        .groupBy("yyyymm")
        .agg(count("*").alias("row_count"))
    )


def count_boundary_overlap(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Count records, distinct rides and already stored rides by export month, start month and end month."""
    group_columns = ["yyyymm", "start_month", "end_month"]
    records = filter_complete_records(rows).select(
        *TRIP_ROWS.key,
        "ride_id",
        clock.utc_month("started_at").alias("start_month"),
        clock.utc_month("ended_at").alias("end_month"),
    )
    rides = records.distinct().groupBy("ride_id", *group_columns).count()
    return (
        rides.join(
            trips.select("ride_id", lit(True).alias("stored")), "ride_id", "left"
        )
        .groupBy(group_columns)
        .agg(
            F.sum("count").alias("records"),
            count("*").alias("rides"),
            count("stored").alias("stored_rides"),
        )
    )


def approx_rides_per_month(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Estimate the distinct ride count after a merge, per month and overall (``all``). Only HLL sketches are shuffled."""
    records = filter_complete_records(
        trips.select(*REQUIRED_FIELDS).unionByName(rows.select(*REQUIRED_FIELDS))
    )
    monthly = records.groupBy(clock.utc_month("started_at").alias("month")).agg(
        count("*").alias("records"),
        hll_sketch_agg(xxhash64("ride_id"), SKETCH_BITS).alias("sketch"),
    )
    return (
        monthly.withColumn("start_month", explode(array("month", lit("all"))))
        .groupBy("start_month")
        .agg(
            F.sum("records").alias("records"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_rides"),
        )
    )


def reconcile_months(
    ledger: DataFrame, trips: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Return each ledger month's ingested record count with its stored ride count and hourly demand totals."""
    rides = trips.groupBy(clock.utc_month("started_at").alias("yyyymm")).agg(
        count("*").alias("stored_rides")
    )
    flows = hourly.groupBy(clock.month_label("date").alias("yyyymm")).agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    return (
        ledger.select("yyyymm", "row_count")
        .join(rides, "yyyymm", "left")
        .join(flows, "yyyymm", "left")
        .fillna(0)
    )


def _origin(file_order: Sequence[str]) -> Column:
    return concat_ws("/", *file_order)


def _deduplicate_records(rows: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Deduplicate by file and row number. Full records are shuffled only if row number bitmaps detect a duplicate."""
    buckets = rows.groupBy(*file_order, shiftright("row_no", 6))
    checks = buckets.agg(
        F.expr(
            "count(*) <=> bit_count(bit_or(shiftleft(1L, int(row_no & 63)))) AS all_differ"
        )
    )
    return (
        rows
        if checks.filter(~col("all_differ")).isEmpty()
        else rows.dropDuplicates([*file_order, "row_no"])
    )


def _find_unresolved_codes(
    rows: DataFrame, stations: DataFrame, delivery_column: str
) -> DataFrame:
    """Return the few station codes that match no station or are used before their ``known_from`` delivery.

    A placeholder station that records its source delivery in ``delivery_column`` is valid only from that delivery
    onward. A stream therefore validates an archive the same way whether or not later ones share its micro-batch.
    """
    references = rows.select(
        explode(array(*STATION_CODE_COLUMNS)).alias("short_name"), delivery_column
    ).dropna()
    known_from = (
        col(delivery_column)
        if delivery_column in stations.columns
        else lit(None).cast(rows.schema[delivery_column].dataType)
    )
    known_codes = stations.select(
        "short_name", "station_id", known_from.alias("known_from")
    )
    codes = (
        references.groupBy("short_name")
        .agg(F.min(delivery_column).alias("first_use"))
        .join(known_codes, "short_name", "left")
    )
    unresolved_codes = codes.filter("station_id IS NULL OR first_use < known_from")
    return unresolved_codes.select("short_name", "known_from", lit(True).alias("doubt"))
