"""Hourly demand: departures and arrivals per station and UTC hour.

Per-station aggregations accept hourly rows keyed by ``station_id`` or, when derived directly from rides, by
``short_name``. Looking up ids after aggregation, when few rows remain, avoids a shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    weekday,
)

from spokeflow.functions import clock
from spokeflow.partitioning import DayFilter


def explode_ride_endpoints(
    trips: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Explode rides into departure and arrival rows, keeping the rows with a station code and a time in ``[start, end)``."""
    trips_in_range = trips.filter(
        clock.in_range("started_at", start, end)
        | clock.in_range("ended_at", start, end)
    )
    endpoint_array = array(
        _endpoint_struct("start_station_id", "started_at", 1),
        _endpoint_struct("end_station_id", "ended_at", 0),
    )
    endpoints = trips_in_range.select(inline(endpoint_array)).filter(
        isnotnull("short_name") & clock.in_range("at", start, end)
    )
    return endpoints.select(
        "short_name",
        clock.utc_date("at").alias("date"),
        clock.utc_hour("at").alias("hour"),
        "departures",
        (1 - col("departures")).alias("arrivals"),
    )


def aggregate_by_hour(counts: DataFrame) -> DataFrame:
    """Sum departures and arrivals per station and hour. A positive ``net_flow`` means the station is losing bicycles.

    Partial aggregation runs before the shuffle, and including the hour in the key limits skew from busy stations.
    """
    totals = counts.groupBy(get_station_key(counts), "date", "hour").agg(
        F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
    )
    return totals.withColumn("net_flow", col("departures") - col("arrivals"))


def compute_hourly_demand(
    trips: DataFrame,
    stations: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Compute demand for each station and hour with activity, in a single scan of the rides."""
    return with_station_id(
        aggregate_by_hour(explode_ride_endpoints(trips, start, end)), stations
    )


def compute_hourly_demand_for_days(
    trips: DataFrame, stations: DataFrame, day_filter: DayFilter
) -> DataFrame:
    """Compute hourly demand for the selected days. ``trips`` only needs the rides that start or end on those days."""
    return with_station_id(
        aggregate_by_hour(
            explode_ride_endpoints(trips).filter(day_filter(col("date")))
        ),
        stations,
    )


def get_station_key(df: DataFrame) -> str:
    """Return the name of the station key column: ``station_id`` if present, otherwise ``short_name``."""
    return "station_id" if "station_id" in df.columns else "short_name"


def with_station_id(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Key the rows by ``station_id``, dropping those with unknown station codes. Aggregate rides before calling this."""
    if get_station_key(df) == "station_id":
        return df
    other_columns = [name for name in df.columns if name != "short_name"]
    return df.join(stations.select("short_name", "station_id"), "short_name").select(
        "station_id", *other_columns
    )


def to_net_flow_series(hourly: DataFrame) -> DataFrame:
    """Convert hourly demand to a time series of station key, ``ts`` (the start of the hour) and ``net_flow``."""
    return hourly.select(
        get_station_key(hourly), clock.hour_start().alias("ts"), "net_flow"
    )


def compute_seasonal_means(hourly: DataFrame) -> DataFrame:
    """Compute the mean net flow per station and hour of the week, over active hours only."""
    return hourly.groupBy(
        get_station_key(hourly), weekday("date").alias("day_of_week"), "hour"
    ).agg(
        count("*").alias("observed_hours"), avg("net_flow").alias("hist_avg_hour_dow")
    )


def compute_seasonal_totals(hourly: DataFrame) -> DataFrame:
    """Count active hours and sum net flow per month, station and hour of the week. Totals are additive across months."""
    month = clock.month_label("date").alias("yyyymm")
    day_of_week = weekday("date").alias("day_of_week")
    return hourly.groupBy(month, "station_id", day_of_week, "hour").agg(
        count("*").alias("observed_hours"), F.sum("net_flow").alias("total_net_flow")
    )


def compute_means_from_totals(totals: DataFrame) -> DataFrame:
    """Compute the same means as :func:`compute_seasonal_means` from the output of :func:`compute_seasonal_totals`."""
    mean = F.sum("total_net_flow") / F.sum("observed_hours")
    return totals.groupBy("station_id", "day_of_week", "hour").agg(
        mean.alias("hist_avg_hour_dow")
    )


def _endpoint_struct(code_column: str, time_column: str, departures: int) -> Column:
    return struct(
        col(code_column).alias("short_name"),
        col(time_column).alias("at"),
        lit(departures).alias("departures"),
    )
