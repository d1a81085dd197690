"""Stock and flow queries over station status snapshots."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from spokeflow.operators import evaluation, readings
from spokeflow.operators import live_features as live
from spokeflow.operators.snapshot_features import (
    get_lookback_period,
    filter_recent_snapshots,
    build_snapshot_features,
)
from spokeflow.queries import DEFAULT_AS_OF
from spokeflow.queries.demand import hourly_station_demand
from spokeflow.queries.inputs import read_demand_for_days
from spokeflow.schemas import SNAPSHOTS, STATIONS
from spokeflow.storage.warehouse import read_table


def nearest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's stock at each hour boundary, using the nearest snapshot within 20 minutes."""
    return readings.get_hourly_readings(read_table(spark, folder, SNAPSHOTS))


def flow_proxy(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly net flow from the decrease in stock."""
    return readings.compute_flow_proxy(read_table(spark, folder, SNAPSHOTS))


def proxy_vs_trip_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's flow proxy error against the net flow derived from rides."""
    snapshots = read_table(spark, folder, SNAPSHOTS)
    return evaluation.compute_proxy_errors(
        snapshots,
        read_demand_for_days(snapshots.select("ts"), folder, shifts=(-1, 0, 1)),
    )


def live_features(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build the forecast features for the next hour."""
    return live.build_live_features(
        *_read_live_inputs(spark, folder, as_of, as_of), as_of
    )


def live_features_replay(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF, days: int = 40
) -> DataFrame:
    """Build point-in-time correct live features at the ``as_of`` time of day for each of the last ``days`` days."""
    as_of_times = [as_of - timedelta(days=days_ago) for days_ago in range(days)]
    return live.replay_live_features(
        *_read_live_inputs(spark, folder, min(as_of_times), as_of), as_of_times
    )


def anomaly_features(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute occupancy, rate of change and deviation from station history for the last 30 days of snapshots."""
    recent_snapshots = filter_recent_snapshots(
        read_table(spark, folder, SNAPSHOTS, during=[get_lookback_period(as_of)]), as_of
    )
    return build_snapshot_features(
        recent_snapshots, read_table(spark, folder, STATIONS)
    )


def _read_live_inputs(
    spark: SparkSession, folder: str, first: datetime, last: datetime
) -> tuple[DataFrame, ...]:
    snapshots = read_table(
        spark, folder, SNAPSHOTS, during=live.get_lag_periods(first, last)
    )
    return (
        read_table(spark, folder, STATIONS),
        snapshots,
        hourly_station_demand(spark, folder),
    )
