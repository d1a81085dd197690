"""Dashboard queries for operators and analysts: current state, priorities and model quality."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from spokeflow.functions.rules import RISK_TYPES
from spokeflow.operators import current, evaluation, views
from spokeflow.plans import history, hourly
from spokeflow.plans.versions import read_served, summarize_served_version
from spokeflow.queries import DEFAULT_AS_OF, DEFAULT_STATION
from spokeflow.queries.inputs import read_demand_for_days
from spokeflow.queries.usage import usage_summary
from spokeflow.schemas import (
    ANOMALY_FLAGS,
    HOURLY_DEMAND,
    MODEL_RUNS,
    PREDICTIONS,
    SNAPSHOTS,
    STATION_CLUSTERS,
    STATIONS,
    TRIPS,
    TableSpec,
)
from spokeflow.storage.warehouse import Warehouse, read_table


def mapped_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stations that have map coordinates."""
    return views.filter_mapped_stations(read_table(spark, folder, STATIONS))


def latest_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest status snapshot for each station."""
    return current.get_latest_status(read_table(spark, folder, SNAPSHOTS))


def latest_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's latest risk flag in the served version."""
    return current.get_latest_flags(read_served(spark, folder, ANOMALY_FLAGS))


def latest_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's usage cluster in the served version."""
    return read_served(spark, folder, STATION_CLUSTERS).drop("computed_at")


def latest_predictions(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return all forecasts in the served version, labelled as live or backtest."""
    return current.label_predictions(read_served(spark, folder, PREDICTIONS), as_of)


def next_hour_forecast(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the live forecast with the latest target time for each station that has one."""
    return current.get_next_forecasts(read_served(spark, folder, PREDICTIONS), as_of)


def latest_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the served model version of each result table."""
    return reduce(
        DataFrame.union,
        [
            summarize_served_version(spark, folder, spec)
            for spec in current.RECENCY_COLUMNS
        ],
    )


def station_overview(
    spark: SparkSession, folder: str, labels: Collection[str] | None = None
) -> DataFrame:
    """Return each mapped station with its status, flag, cluster and colour for the network map."""
    return views.build_station_overview(
        *_read_served_tables(
            spark, folder, STATIONS, SNAPSHOTS, ANOMALY_FLAGS, STATION_CLUSTERS
        ),
        labels,
    )


def rebalancing_priority(
    spark: SparkSession, folder: str, risk_types: Collection[str] = RISK_TYPES
) -> DataFrame:
    """Rank flagged stations by rebalancing priority."""
    tables = _read_served_tables(
        spark, folder, STATIONS, SNAPSHOTS, ANOMALY_FLAGS, STATION_CLUSTERS
    )
    return views.rank_rebalancing_priority(*tables, risk_types)


def next_hour_stock_risk(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Rank stations by stockout or overflow risk, projected from current stock and the live forecast."""
    return views.rank_stock_risk(
        *_read_served_tables(spark, folder, STATIONS, SNAPSHOTS, PREDICTIONS), as_of
    )


def station_detail(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return the current stock, cluster and live forecast for each station name."""
    return views.build_station_detail(
        *_read_served_tables(
            spark, folder, STATIONS, SNAPSHOTS, STATION_CLUSTERS, PREDICTIONS
        ),
        as_of,
    )


def station_history(
    spark: SparkSession,
    folder: str,
    station_id: str = DEFAULT_STATION,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return one station's timeline of actual flow, forecasts and flags, read from tables sorted by station.

    If the folder has no stored hourly demand, these tables are first written to a working copy.
    """
    warehouse = Warehouse(spark, folder)
    if not warehouse.table(HOURLY_DEMAND).exists():
        warehouse = Warehouse.working_copy(spark, folder, STATIONS, TRIPS)
        warehouse.start_from(folder, (PREDICTIONS, ANOMALY_FLAGS))
        hourly.rebuild_hourly(warehouse)
    return history.build_station_timeline(warehouse, station_id, as_of)


def anomaly_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's flag history across all model versions."""
    return views.build_anomaly_history(read_table(spark, folder, ANOMALY_FLAGS))


def model_run_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast error and clustering quality metrics by model run."""
    return views.build_model_run_history(read_table(spark, folder, MODEL_RUNS))


def cluster_usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each clustered station's daily usage, for sanity-checking the cluster labels."""
    clusters = read_served(spark, folder, STATION_CLUSTERS)
    return views.build_cluster_usage_profile(usage_summary(spark, folder), clusters)


def network_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of tracked stations and the latest snapshot timestamp."""
    return views.compute_network_kpis(
        *_read_served_tables(spark, folder, STATIONS, SNAPSHOTS)
    )


def network_centroid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and centroid of the stations shown for each cluster filter."""
    return views.compute_network_centroid(
        *_read_served_tables(spark, folder, STATIONS, STATION_CLUSTERS)
    )


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the available filter values for cluster label, risk type and forecast metric."""
    return views.get_facet_values(
        *_read_served_tables(
            spark, folder, STATIONS, STATION_CLUSTERS, ANOMALY_FLAGS, MODEL_RUNS
        )
    )


def predicted_vs_actual(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Join the served version's past forecasts to actual net flow."""
    predictions = read_served(spark, folder, PREDICTIONS)
    demand = read_demand_for_days(
        current.get_backtests(predictions, as_of).select("target_ts"), folder
    )
    return evaluation.join_actuals(predictions, demand, as_of)


def forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for each stored forecast version."""
    predictions = read_table(spark, folder, PREDICTIONS)
    return evaluation.compute_errors_by_version(
        predictions, read_demand_for_days(predictions.select("target_ts"), folder)
    )


def station_forecast_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the served model's error with the weekly seasonal naive baseline for each station."""
    predictions = read_served(spark, folder, PREDICTIONS)
    demand = read_demand_for_days(
        predictions.select("target_ts"), folder, shifts=(-7, 0)
    )
    return evaluation.compute_errors_by_station(predictions, demand)


def _read_served_tables(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> list[DataFrame]:
    """Read the given tables, filtering versioned tables to their served version."""
    return [
        (read_served if spec in current.RECENCY_COLUMNS else read_table)(
            spark, folder, spec
        )
        for spec in specs
    ]
