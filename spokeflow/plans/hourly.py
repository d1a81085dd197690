"""Maintain the pre-aggregated hourly demand table so that model jobs can avoid scanning the rides."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date

from spokeflow.operators import demand
from spokeflow.periods import MonthRange
from spokeflow.schemas import HOURLY_DEMAND, STATIONS, TRIPS
from spokeflow.storage.warehouse import Warehouse


def rebuild_hourly(warehouse: Warehouse, months: MonthRange | None = None) -> None:
    """Recompute hourly demand for the given months from the stored rides, leaving other months unchanged.

    Runs a full rebuild if no months are given or the table does not exist yet.
    """
    table = warehouse.table(HOURLY_DEMAND)
    with table.writing():
        start, end = (
            (months.start, months.end) if months and table.exists() else (None, None)
        )
        table.overwrite(_compute_from_rides(warehouse, start, end))


def ensure_hourly(warehouse: Warehouse) -> None:
    """Build the hourly demand table if it does not exist."""
    if not warehouse.table(HOURLY_DEMAND).exists():
        rebuild_hourly(warehouse)


def rebuild_days(warehouse: Warehouse, rides: DataFrame) -> None:
    """Recompute hourly demand from the stored rides for the days on which ``rides`` start or end.

    Both tables are partitioned by day, so no other day is read or written. Counts are overwritten
    rather than incremented, which makes the rebuild idempotent.
    """
    affected_days = [
        day
        for (day,) in demand.explode_ride_endpoints(rides)
        .select(unix_date("date"))
        .distinct()
        .collect()
    ]

    def is_affected_day(date: Column) -> Column:
        return unix_date(date).isin(affected_days)

    if affected_days:
        table = warehouse.table(HOURLY_DEMAND)
        with table.writing():
            stored_rides = warehouse.table(TRIPS).read(on_days=is_affected_day)
            table.overwrite(
                demand.compute_hourly_demand_for_days(
                    stored_rides, warehouse.read(STATIONS), is_affected_day
                )
            )


def read_hourly_demand(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Read hourly demand starting at ``since`` (a UTC midnight), computing it from rides if the table is missing."""
    if not warehouse.table(HOURLY_DEMAND).exists():
        return _compute_from_rides(warehouse, since, None)
    hourly = warehouse.read(HOURLY_DEMAND, during=[(since, None)])
    return hourly if since is None else hourly.filter(col("date") >= since.date())


def read_hourly_by_any_key(
    warehouse: Warehouse, since: datetime | None = None
) -> DataFrame:
    """Like :func:`read_hourly_demand`, but rows computed from rides stay keyed by short code.

    Intended for callers that join to the stations table themselves.
    """
    if warehouse.table(HOURLY_DEMAND).exists():
        return read_hourly_demand(warehouse, since)
    return demand.aggregate_by_hour(
        demand.explode_ride_endpoints(
            warehouse.read(TRIPS, during=[(since, None)]), since
        )
    )


def _compute_from_rides(
    warehouse: Warehouse, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Aggregate the stored rides into hourly demand between ``start`` and ``end``.

    Rides are partitioned by both start and end day, so pruning never drops a ride that ends on a later day.
    """
    return demand.compute_hourly_demand(
        warehouse.read(TRIPS, during=[(start, end)]),
        warehouse.read(STATIONS),
        start,
        end,
    )
