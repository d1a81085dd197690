"""Anomaly detection features that compare each snapshot with its station's history.

A station may report at any rate, so to avoid skew no window spans all of a station's snapshots.
Snapshot windows are partitioned by station and hour. State from earlier hours (the last stock, and
running totals for the same hour of the week) is computed on one summary row per station and hour.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    try_divide,
)

from spokeflow.functions import clock
from spokeflow.operators import keyed
from spokeflow.partitioning import Period
from spokeflow.periods import as_utc
from spokeflow.schemas import STOCK_HISTORY

LOOKBACK_DAYS = 30
INPUTS = (
    "hour",
    "day_of_week",
    "occupancy_ratio",
    "rate_of_change",
    "deviation_from_hist_avg",
)

STATION_HOUR_KEY = ["station_id", "epoch_hour"]


def get_lookback_period(as_of: datetime, lookback_days: int = LOOKBACK_DAYS) -> Period:
    """Return the open-ended period starting ``lookback_days`` before ``as_of``."""
    return as_utc(as_of) - timedelta(days=lookback_days), None


def filter_recent_snapshots(
    snapshots: DataFrame, as_of: datetime, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Filter snapshots to the lookback period."""
    return snapshots.filter(
        clock.in_range("ts", *get_lookback_period(as_of, lookback_days))
    )


def build_snapshot_features(
    snapshots: DataFrame, stations: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Compute occupancy, change since the previous snapshot, and deviation from the prior hour-of-week mean.

    Snapshots of unknown stations are dropped. For incremental processing, pass the output of
    :func:`summarize_stock_history` for the earlier snapshots as ``history``.
    """
    readings = _select_readings(snapshots).repartition(*STATION_HOUR_KEY)
    hour_window = Window.partitionBy(STATION_HOUR_KEY).orderBy("ts")
    bikes = col("bikes")
    with_hour_stats = readings.withColumns(
        {
            "previous_in_hour": lag(bikes).over(hour_window),
            "reports_in_hour": row_number().over(hour_window) - 1,
            "bikes_in_hour": F.sum(bikes).over(
                hour_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - bikes,
        }
    )
    prior_state = _compute_prior_state(_aggregate_by_hour(readings), history)
    prior_state = prior_state.join(
        stations.select("station_id", "capacity"), "station_id"
    )
    prior_mean = try_divide(
        col("earlier_bikes") + col("bikes_in_hour"),
        col("earlier_reports") + col("reports_in_hour"),
    )
    # The snapshots are already partitioned and sorted by station and hour, so a sort-merge join won't reshuffle them.
    return with_hour_stats.join(prior_state.hint("merge"), STATION_HOUR_KEY).select(
        "station_id",
        "ts",
        clock.utc_hour("ts").alias("hour"),
        clock.day_of_week("ts").alias("day_of_week"),
        try_divide(bikes, "capacity").alias("occupancy_ratio"),
        (bikes - coalesce("previous_in_hour", "previous_bikes")).alias(
            "rate_of_change"
        ),
        prior_mean.alias("hist_avg_hour_dow"),
        (bikes - prior_mean).alias("deviation_from_hist_avg"),
    )


def summarize_stock_history(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots into the state that later batches need, at most 168 rows per station."""
    return _aggregate_by_week_hour(_aggregate_by_hour(_select_readings(snapshots)))


def advanced_history(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Merge in one ``batch`` of :func:`summarize_stock_history` output, skipping rows already at that batch."""
    updates = more.join(stored, [*STOCK_HISTORY.key, "batch"], "left_anti")
    key = list(STOCK_HISTORY.key)
    merged = _aggregate_by_week_hour(
        stored.join(updates, key, "left_semi").unionByName(updates)
    )
    return keyed.upsert_rows(
        stored, merged.join(updates.select(*key, "batch"), key), key
    )


def _select_readings(snapshots: DataFrame) -> DataFrame:
    """Select stock readings with non-null keys.

    Spark would infer the null filter for only one of two consumers; making it explicit lets both share a shuffle.
    """
    bikes = col("num_bikes_available").cast("long")
    readings = snapshots.select(
        "station_id",
        "ts",
        clock.epoch_hour("ts").alias("epoch_hour"),
        bikes.alias("bikes"),
    )
    return readings.filter(isnotnull("station_id") & isnotnull("epoch_hour"))


def _aggregate_by_hour(readings: DataFrame) -> DataFrame:
    summaries = readings.groupBy(STATION_HOUR_KEY).agg(
        count("*").alias("reports"),
        F.sum("bikes").alias("total_bikes"),
        F.max("ts").alias("last_ts"),
        max_by("bikes", "ts").alias("last_bikes"),
    )
    return summaries.withColumn(
        "week_hour", pmod("epoch_hour", lit(clock.HOURS_PER_WEEK)).cast("int")
    )


def _aggregate_by_week_hour(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy(*STOCK_HISTORY.key).agg(
        F.sum("reports").alias("reports"),
        F.sum("total_bikes").alias("total_bikes"),
        F.max("last_ts").alias("last_ts"),
        max_by("last_bikes", "last_ts").alias("last_bikes"),
    )


def _compute_prior_state(summaries: DataFrame, history: DataFrame | None) -> DataFrame:
    """Compute each station-hour's state from earlier hours. History rows have a null ``epoch_hour`` and sort first."""
    if history is not None:
        summaries = summaries.unionByName(history, allowMissingColumns=True)
    order_by = [col("epoch_hour").asc_nulls_first(), "last_ts"]
    station_window = Window.partitionBy("station_id").orderBy(*order_by)
    prior_weeks_window = (
        Window.partitionBy("station_id", "week_hour")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return summaries.select(
        *STATION_HOUR_KEY,
        lag("last_bikes").over(station_window).alias("previous_bikes"),
        coalesce(F.sum("reports").over(prior_weeks_window), lit(0)).alias(
            "earlier_reports"
        ),
        coalesce(F.sum("total_bikes").over(prior_weeks_window), lit(0)).alias(
            "earlier_bikes"
        ),
    )
