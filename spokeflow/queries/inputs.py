"""Demand inputs for queries, computed directly from the trips table so they are never stale."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, collect_set, explode

from spokeflow.functions import clock
from spokeflow.operators import demand
from spokeflow.schemas import STATIONS, TRIPS
from spokeflow.storage.warehouse import read_table


def read_ride_counts(
    spark: SparkSession, folder: str, since: datetime | None = None
) -> DataFrame:
    """Read unaggregated ride counts from ``since`` onward. These can be summed without first grouping by hour."""
    return demand.explode_ride_endpoints(
        read_table(spark, folder, TRIPS, during=[(since, None)]), start=since
    )


def read_hourly_demand(
    spark: SparkSession, folder: str, since: datetime | None = None
) -> DataFrame:
    """Return hourly demand by short code."""
    return demand.aggregate_by_hour(read_ride_counts(spark, folder, since))


def read_demand_for_days(
    timestamps: DataFrame, folder: str, shifts: Sequence[int] = (0,)
) -> DataFrame:
    """Return hourly demand for the UTC dates in single-column ``timestamps``, applying each day offset in ``shifts``.

    These dates are a small subset of the history. They are passed as a scalar subquery, which enables
    partition pruning on a warehouse's trips table. Other rides are filtered out before any shuffle.
    """
    spark = timestamps.sparkSession
    day = clock.utc_date(timestamps.columns[0])
    days = timestamps.select(explode(array(*[day + shift for shift in shifts]))).agg(
        collect_set("col")
    )
    day_filter = partial(array_contains, days.scalar())
    trips = read_table(spark, folder, TRIPS, on_days=day_filter)
    return demand.compute_hourly_demand_for_days(
        trips, read_table(spark, folder, STATIONS), day_filter
    )


def resolve_station_ids(df: DataFrame, folder: str) -> DataFrame:
    """Map the short codes in a ride count or demand aggregate to ``station_id``."""
    return demand.with_station_id(df, read_table(df.sparkSession, folder, STATIONS))
