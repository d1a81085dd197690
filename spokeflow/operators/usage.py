"""Station usage metrics by day, hour of day and trip duration.

``counts`` may hold hourly aggregates or unaggregated departure and arrival events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count,
    desc,
    percentile_approx,
    row_number,
    try_divide,
    when,
)

from spokeflow.functions import clock, rules
from spokeflow.operators.demand import get_station_key

MEASURES = (
    "avg_trips_per_day",
    "weekday_weekend_ratio",
    "peak_hour",
    "avg_trip_duration_min",
    "net_flow_variance",
)
DURATION_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}
HOURS_OF_DAY = range(24)


def aggregate_by_day(counts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate departures, activity (departures plus arrivals) and ``extra_aggs`` per station and active day."""
    daily = counts.groupBy(get_station_key(counts), "date").agg(
        F.sum("departures").alias("departures"),
        F.sum(col("departures") + col("arrivals")).alias("activity"),
        *extra_aggs,
    )
    return daily.withColumn("is_weekend", clock.is_weekend("date"))


def summarize_usage(daily: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each station's means over its active days, weekday-to-weekend ratio and ``extra_aggs``."""
    weekday_mean = avg(when(~col("is_weekend"), col("departures")))
    weekend_mean = avg(when(col("is_weekend"), col("departures")))
    return daily.groupBy(get_station_key(daily)).agg(
        avg("activity").alias("avg_trips_per_day"),
        weekday_mean.alias("weekday_avg_departures"),
        weekend_mean.alias("weekend_avg_departures"),
        rules.weekday_weekend_ratio(weekday_mean, weekend_mean).alias(
            "weekday_weekend_ratio"
        ),
        *extra_aggs,
    )


def compute_hour_profile(counts: DataFrame) -> DataFrame:
    """Sum departures per station and hour of day, and flag the peak hour. Ties go to the earliest hour."""
    totals = counts.groupBy(get_station_key(counts), "hour").agg(
        F.sum("departures").alias("total_departures")
    )
    rank_window = Window.partitionBy(get_station_key(counts)).orderBy(
        desc("total_departures"), "hour"
    )
    return totals.withColumn("is_peak", row_number().over(rank_window) == 1)


def compute_mean_durations(trips: DataFrame) -> DataFrame:
    """Compute the trip count and uncapped mean duration per origin short code, using positive durations only."""
    return _aggregate_by_origin(trips, avg("minutes").alias("avg_trip_duration_min"))


def compute_duration_quantiles(
    trips: DataFrame, relative_error: float = 0.001
) -> DataFrame:
    """Approximate trip duration quantiles per origin short code, using mergeable sketches of bounded size."""
    quantiles = percentile_approx(
        "minutes", list(DURATION_QUANTILES.values()), round(1 / relative_error)
    )
    return _aggregate_by_origin(
        trips,
        *[
            quantiles[index].alias(name)
            for index, name in enumerate(DURATION_QUANTILES)
        ],
    )


def build_usage_features(
    hourly: DataFrame, trips: DataFrame, stations: DataFrame
) -> DataFrame:
    """Build the five station clustering features. A feature that is undefined for a station is null.

    The daily rollup also includes hour-of-day totals and the moments of net flow, so all four hourly
    features come from a single shuffle of the hourly rows.
    """
    key = get_station_key(hourly)
    net_flow = col("net_flow").cast("double")
    daily = aggregate_by_day(
        hourly.repartition(key),
        count("*").alias("hours"),
        F.sum(net_flow).alias("flow"),
        F.sum(net_flow * net_flow).alias("flow_squared"),
        *[
            F.sum(when(col("hour") == hour, col("departures"))).alias(f"at_{hour}")
            for hour in HOURS_OF_DAY
        ],
    )
    num_hours = F.sum("hours")
    flow_sum = F.sum("flow")
    variance = try_divide(
        num_hours * F.sum("flow_squared") - flow_sum * flow_sum,
        num_hours * (num_hours - 1),
    )
    departures_by_hour = array(*[F.sum(f"at_{hour}") for hour in HOURS_OF_DAY])
    peak_hour = (array_position("by_hour", array_max("by_hour")) - 1).cast("int")
    return (
        summarize_usage(
            daily,
            departures_by_hour.alias("by_hour"),
            variance.alias("net_flow_variance"),
        )
        .withColumn("peak_hour", peak_hour)
        .join(stations.select("station_id", "short_name"), key)
        .join(compute_mean_durations(trips), "short_name", "left")
        .select("station_id", *MEASURES)
    )


def compute_cluster_centres(members: DataFrame, *cluster_key: str) -> DataFrame:
    """Compute each cluster's size, unscaled feature means and archetype label."""
    centroids = members.groupBy(*cluster_key).agg(
        count("*").alias("members"), *[avg(name).alias(name) for name in MEASURES]
    )
    label = rules.archetype(col("weekday_weekend_ratio"), col("avg_trips_per_day"))
    return centroids.withColumn("cluster_label", label)


def _aggregate_by_origin(trips: DataFrame, *aggregates: Column) -> DataFrame:
    duration_minutes = clock.micros_between("started_at", "ended_at") / (
        60 * clock.MICROS_PER_SECOND
    )
    return (
        trips.filter(col("ended_at") > col("started_at"))
        .select(
            col("start_station_id").alias("short_name"),
            duration_minutes.alias("minutes"),
        )
        .groupBy("short_name")
        .agg(count("*").alias("trip_count"), *aggregates)
    )
