"""Station usage and usage-based clustering queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from spokeflow.models import clustering, silhouette
from spokeflow.models.clustering import KSweepResult, UsageFeatureSpace
from spokeflow.operators import usage
from spokeflow.plans.versions import read_served
from spokeflow.queries.inputs import (
    read_hourly_demand,
    resolve_station_ids,
    read_ride_counts,
)
from spokeflow.schemas import STATION_CLUSTERS, STATIONS, TRIPS
from spokeflow.storage.warehouse import read_table


def daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate departures and total activity per station and active day."""
    return resolve_station_ids(
        usage.aggregate_by_day(read_ride_counts(spark, folder)), folder
    )


def usage_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each station's mean daily activity and weekday versus weekend departures."""
    return resolve_station_ids(
        usage.summarize_usage(usage.aggregate_by_day(read_ride_counts(spark, folder))),
        folder,
    )


def hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate each station's departures by hour of day and flag its peak hour."""
    return resolve_station_ids(
        usage.compute_hour_profile(read_ride_counts(spark, folder)), folder
    )


def avg_trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean ride duration per origin station."""
    return resolve_station_ids(
        usage.compute_mean_durations(read_table(spark, folder, TRIPS)), folder
    )


def approx_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate ride duration quantiles per origin station to show when outliers skew the mean."""
    return resolve_station_ids(
        usage.compute_duration_quantiles(read_table(spark, folder, TRIPS)), folder
    )


def usage_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the five usage features for each station with rides."""
    trips = read_table(spark, folder, TRIPS)
    stations = read_table(spark, folder, STATIONS)
    return usage.build_usage_features(
        read_hourly_demand(spark, folder), trips, stations
    )


def standardize_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize the usage features to z-scores, excluding stations with missing values."""
    return _build_usage_space(spark, folder).standardized()


def kmeans_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return the best clustering for each candidate k, with the metrics used to select k."""
    feature_space = _build_usage_space(spark, folder)
    return KSweepResult.run(feature_space).report(feature_space)


def refine_station_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Refine the served clusters using current usage features, preserving cluster IDs."""
    served_clusters = read_served(spark, folder, STATION_CLUSTERS)
    return clustering.refine_clusters(
        _build_usage_space(spark, folder), served_clusters
    )


def label_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored cluster's centroid from current usage features and derive its label."""
    member_features = read_table(spark, folder, STATION_CLUSTERS).join(
        usage_features(spark, folder).dropna(), "station_id"
    )
    return usage.compute_cluster_centres(member_features, "model_version", "cluster_id")


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each station's exact silhouette score (-1 to 1) for the served clustering."""
    served_clusters = read_served(spark, folder, STATION_CLUSTERS)
    return silhouette.silhouettes(
        _build_usage_space(spark, folder).points(),
        _select_assignments_by_version(served_clusters),
    ).drop("grouping")


def approx_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each stored cluster's mean silhouette score without computing all pairwise station distances."""
    assignments = _select_assignments_by_version(
        read_table(spark, folder, STATION_CLUSTERS)
    )
    scores = silhouette.approx_silhouettes(
        _build_usage_space(spark, folder).points(), assignments, len(usage.MEASURES)
    )
    return scores.groupBy(col("grouping").alias("model_version"), "cluster_id").agg(
        count("*").alias("members"), avg("silhouette").alias("mean_silhouette")
    )


def _build_usage_space(spark: SparkSession, folder: str) -> UsageFeatureSpace:
    return UsageFeatureSpace.of(usage_features(spark, folder))


def _select_assignments_by_version(clusters: DataFrame) -> DataFrame:
    return clusters.select(
        "station_id", col("model_version").alias("grouping"), "cluster_id"
    )
