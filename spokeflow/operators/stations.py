"""Operators that update the stations table from the live feed and trip records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from spokeflow.functions import rules
from spokeflow.operators import keyed
from spokeflow.operators.claims import outrun
from spokeflow.periods import as_utc
from spokeflow.schemas import CODE_OWNERS, STATIONS
from spokeflow.storage.scratch import stage

FEED_FIELDS = ("short_name", "name", "lat", "lon", "capacity")


def get_latest_listings(station_info: DataFrame) -> DataFrame:
    """Return each station's latest listing, with ``first_seen`` and ``last_seen`` from its first and last polls."""
    listing = struct(*FEED_FIELDS, col("polled_at").alias("last_seen"), "poll_id")
    latest = station_info.groupBy("station_id").agg(
        max_by(listing, struct("poll_id", "position")).alias("last"),
        min_by("polled_at", "poll_id").alias("first_seen"),
    )
    return latest.select("station_id", "first_seen", "last.*")


def with_listings(stored: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_listings`, overwriting every column except ``first_seen``.

    A listing from an older poll than the stored row's is treated as a replay and ignored.
    """
    existing = stored.select(
        "station_id",
        col("first_seen").alias("known_since"),
        col("poll_id").alias("known_poll"),
    )
    updates = (
        listings.join(existing, "station_id", "left")
        .filter(col("known_poll").isNull() | (col("poll_id") >= col("known_poll")))
        .withColumn("first_seen", coalesce("known_since", "first_seen"))
        .select(*stored.columns)
    )
    return keyed.upsert_rows(stored, updates, STATIONS.key)


def with_former_codes(stations: DataFrame, former_codes: DataFrame) -> DataFrame:
    """Return the distinct non-null (``short_name``, ``station_id``) pairs in either table."""
    return (
        stations.select(*CODE_OWNERS.columns)
        .union(former_codes.select(*CODE_OWNERS.columns))
        .dropna()
        .distinct()
    )


def extract_station_codes(records: DataFrame, file_order: Sequence[str]) -> DataFrame:
    """Return each short code in the trip records with its first non-null station name, if any.

    Names are ordered by file, then start before end station, then row. The first column of
    ``file_order`` is returned to identify the source of the name.
    """

    def station_struct(prefix: str, rank: int) -> Column:
        code = col(f"{prefix}_station_id")
        name = col(f"{prefix}_station_name")
        return struct(
            code.alias("short_name"), name.alias("name"), lit(rank).alias("side")
        )

    endpoints = records.select(
        *file_order,
        "row_no",
        inline(array(station_struct("start", 0), station_struct("end", 1))),
    )
    first_occurrences = (
        endpoints.dropna(subset=["short_name"])
        .groupBy("short_name", "name", *file_order, "side")
        .agg(F.min("row_no").alias("row_no"))
    )
    order_by = [isnull("name"), *file_order, "side", "row_no"]
    return keyed.first_per_key(
        first_occurrences,
        ["short_name"],
        order_by,
        ["short_name", "name", file_order[0]],
    )


def build_placeholders(
    codes: DataFrame, stations: DataFrame, as_of: datetime
) -> DataFrame:
    """Build a placeholder station for each code from :func:`extract_station_codes` that matches no station.

    Placeholders have no coordinates or capacity. ``reason`` holds the rejection reason, or null for valid rows.
    """
    placeholders = codes.join(stations, "short_name", "left_anti").select(
        rules.placeholder_id("short_name").alias("station_id"),
        *codes.columns,
        *[
            lit(None).cast(STATIONS.columns[name]).alias(name)
            for name in ("lat", "lon", "capacity")
        ],
        *[lit(as_utc(as_of)).alias(name) for name in ("first_seen", "last_seen")],
    )
    with_reason = placeholders.join(
        stations.select("station_id", lit("id taken").alias("reason")),
        "station_id",
        "left",
    )
    return with_reason.withColumn(
        "reason", when(isnull("name"), "never named").otherwise(col("reason"))
    )


def resolve_placeholder_claims(
    station_info: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build a replacement row from the first listing of each new station that has a placeholder's code.

    Claims are resolved in listing order: each is accepted unless an earlier accepted claim has the
    same code or id. ``reason`` identifies the conflict, and is null for accepted claims.
    """
    placeholders = stations.filter(
        col("station_id") == rules.placeholder_id("short_name")
    )
    placeholders = placeholders.select(
        "short_name", "first_seen", col("station_id").alias("replaced_id")
    )
    non_placeholders = station_info.filter(
        ~col("station_id").startswith(rules.placeholder_id(lit("")))
    )
    # Listings repeat in every poll, so deduplicate them before joining to stations.
    first_listings = keyed.first_per_key(
        non_placeholders, ["short_name", "station_id"], ["poll_id", "position"]
    )
    new_stations = first_listings.join(placeholders, "short_name").join(
        stations, "station_id", "left_anti"
    )
    claims = stage(
        new_stations.withColumns(
            {"request": struct("poll_id", "position"), "last_seen": col("polled_at")}
        )
    )

    unpivot_expr = "stack(2, 'code ' || short_name, station_id, 'id ' || station_id, short_name) AS (thing, holder)"
    resolved = claims.join(
        outrun(claims.selectExpr("request", unpivot_expr)).withColumn(
            "lost", lit(True)
        ),
        "request",
        "left",
    )
    accepted = resolved.filter(isnull("lost")).select(
        "short_name", col("request").alias("winner")
    )
    reason = when(col("winner") < col("request"), "code taken").when(
        col("lost"), "id taken"
    )
    return resolved.join(accepted, "short_name", "left").select(
        *STATIONS.columns, "replaced_id", "poll_id", reason.alias("reason")
    )
