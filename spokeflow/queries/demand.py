"""Queries for hourly demand and forecast model training data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokeflow.operators import demand, evaluation
from spokeflow.operators import demand_features as features
from spokeflow.periods import midnight_before
from spokeflow.queries import DEFAULT_AS_OF
from spokeflow.queries.inputs import read_hourly_demand, resolve_station_ids
from spokeflow.schemas import STATIONS, TRIPS
from spokeflow.storage.scratch import stage
from spokeflow.storage.warehouse import read_table


def hourly_station_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Return departures, arrivals and net flow for each station and active hour."""
    return resolve_station_ids(read_hourly_demand(spark, folder), folder)


def hourly_endpoint_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly departures, arrivals and net flow by short code, including codes with no matching station."""
    return demand.aggregate_by_hour(
        demand.explode_ride_endpoints(read_table(spark, folder, TRIPS))
    )


def actual_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's net flow as a time series."""
    return demand.to_net_flow_series(hourly_station_demand(spark, folder))


def seasonal_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's mean net flow by hour of the week."""
    return resolve_station_ids(
        demand.compute_seasonal_means(read_hourly_demand(spark, folder)), folder
    )


def demand_features(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    dense: bool = False,
) -> DataFrame:
    """Build the forecast model's features and target for the last 90 days."""
    recent_demand = read_hourly_demand(
        spark, folder, midnight_before(as_of, features.LOOKBACK_DAYS)
    )
    return features.build_demand_features(
        recent_demand, read_table(spark, folder, STATIONS), dense
    )


def dense_demand_features(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Build demand features on a gap-filled series, so lags are exact hour offsets even at low-traffic stations."""
    return demand_features(spark, folder, as_of, dense=True)


def chronological_split(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Assign the earliest 80% of complete feature rows to the training set and the rest to the test set."""
    return features.chronological_split(
        _stage_complete_rows(spark, folder, as_of, "station_id", "ts")
    )


def naive_baseline(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Compute test set errors for the seasonal naive baseline, which uses the weekly lag as its forecast."""
    features_df = _stage_complete_rows(
        spark, folder, as_of, "ts", features.TARGET, features.BASELINE
    )
    return evaluation.compute_baseline_errors(
        features.chronological_split(features_df).filter(col("side") == "test")
    )


def approx_split_cutoff(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return a train/test cutoff estimated with a quantile sketch, and the exact row count of each set."""
    return features.approx_split(_stage_complete_rows(spark, folder, as_of, "ts"))


def _stage_complete_rows(
    spark: SparkSession, folder: str, as_of: datetime, *columns: str
) -> DataFrame:
    """Materialize feature rows with no nulls, since a split reads them twice: to find the cutoff and to apply it."""
    return stage(demand_features(spark, folder, as_of).dropna().select(*columns))
