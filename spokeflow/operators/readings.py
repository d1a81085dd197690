"""Nearest-timestamp lookups of station stock in irregularly spaced snapshots.

A probe is a timestamp to look up. Its nearest snapshot may be earlier or later, at most
``TOLERANCE`` away. Ties go to the earlier snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, min_by, unix_seconds, when

from spokeflow.functions import clock

TOLERANCE = timedelta(minutes=20)
TOLERANCE_SECONDS = int(TOLERANCE.total_seconds())
BIKES = "num_bikes_available"


def join_probes_to_snapshots(
    snapshots: DataFrame, probes: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Join probes (``probe_ts``) to all snapshots within tolerance; the nearest has the lowest ``remoteness``.

    Timestamps are bucketed by twice the tolerance. Each probe's range overlaps two buckets, which
    turns the range join into an equi-join.
    """
    bucket_seconds = 2 * TOLERANCE_SECONDS
    first_bucket = floor(
        (unix_seconds("probe_ts") - TOLERANCE_SECONDS) / bucket_seconds
    )
    probes = probes.withColumn("bucket", explode(array(first_bucket, first_bucket + 1)))
    snapshots = snapshots.withColumn(
        "bucket", floor(unix_seconds("ts") / bucket_seconds)
    )
    return _filter_within_tolerance(snapshots.join(probes, [*on, "bucket"]))


def get_hourly_readings(snapshots: DataFrame) -> DataFrame:
    """Return each station's nearest reading for every full hour with a snapshot within tolerance."""
    return (
        _match_nearest_hour(snapshots)
        .groupBy("station_id", "probe_ts")
        .agg(
            min_by("ts", "remoteness").alias("snapshot_ts"),
            min_by(BIKES, "remoteness").alias(BIKES),
        )
    )


def compute_flow_proxy(snapshots: DataFrame) -> DataFrame:
    """Compute the hourly decrease in stock, a proxy for net flow until trips are published."""
    boundary_readings = _match_nearest_hour(snapshots).withColumn(
        "hour_ts", explode(array("probe_ts", clock.add_hours("probe_ts", -1)))
    )
    is_hour_start = col("probe_ts") == col("hour_ts")
    hourly = boundary_readings.groupBy("station_id", "hour_ts").agg(
        nearest_reading(is_hour_start).alias("start_bikes"),
        nearest_reading(~is_hour_start).alias("end_bikes"),
    )
    return hourly.withColumn(
        "flow_proxy", col("start_bikes").cast("long") - col("end_bikes")
    )


def nearest_reading(condition: Column) -> Column:
    """Return an aggregate giving the stock of the nearest match that satisfies ``condition``, or null if none does."""
    return min_by(BIKES, when(condition, col("remoteness")))


def _match_nearest_hour(snapshots: DataFrame) -> DataFrame:
    """Match snapshots to their nearest full hour. No join is needed, as the tolerance is under half an hour."""
    nearest_hour = floor(unix_seconds("ts") / clock.SECONDS_PER_HOUR + 0.5)
    return _filter_within_tolerance(
        snapshots.withColumn("probe_ts", clock.from_epoch_hour(nearest_hour))
    )


def _filter_within_tolerance(candidates: DataFrame) -> DataFrame:
    offset_micros = clock.micros_between("probe_ts", "ts")
    matches = candidates.filter(
        F.abs(offset_micros) <= TOLERANCE_SECONDS * clock.MICROS_PER_SECOND
    )
    return matches.withColumn(
        "remoteness", 2 * F.abs(offset_micros) + (offset_micros > 0).cast("long")
    )
