"""Compute seasonal means for live scoring from incrementally maintained monthly sums and counts of hourly demand.

Totals for each (month, weekday) pair are aggregated lazily, when a forecast first needs them, and
recorded with a fingerprint of their source files. Only pairs whose fingerprint has changed are
recomputed, regardless of which job modified hourly demand or where it was interrupted.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_xor, col, concat_ws, explode, weekday, xxhash64

from spokeflow.functions import clock
from spokeflow.functions.constants import nested_literal
from spokeflow.operators import demand
from spokeflow.periods import next_full_hour
from spokeflow.plans.hourly import ensure_hourly
from spokeflow.schemas import (
    HOURLY_DEMAND,
    SEASONAL_TOTALS,
    STATIONS,
    SUMMED_WEEKDAYS,
    TRIPS,
)
from spokeflow.session import create_single_row_df
from spokeflow.storage.warehouse import Warehouse

HOUR = timedelta(hours=1)


def refresh_totals(
    warehouse: Warehouse, weekdays: Collection[int] = range(7)
) -> list[str]:
    """Recompute totals for the ``weekdays`` whose hourly demand has changed, and return the affected months."""
    ensure_hourly(warehouse)
    hourly_table = warehouse.table(HOURLY_DEMAND)
    fingerprint_table = warehouse.table(SUMMED_WEEKDAYS)
    with hourly_table.writing():
        files = hourly_table.files().filter(weekday("day").isin(list(weekdays)))
        fingerprints = files.groupBy(_month_and_weekday("day")).agg(
            bit_xor(xxhash64("day", "name"))
        )
        current = dict(fingerprints.collect())
        previous = dict(fingerprint_table.read().collect())
        stale_keys = sorted(key for key, _ in current.items() - previous.items())
        if stale_keys:
            hourly = hourly_table.read(
                on_days=lambda day: _month_and_weekday(day).isin(stale_keys)
            )
            warehouse.table(SEASONAL_TOTALS).overwrite(
                demand.compute_seasonal_totals(hourly)
            )
            entries = explode(
                nested_literal(previous | current, "map<string, bigint>")
            ).alias(*SUMMED_WEEKDAYS.columns)
            fingerprint_table.overwrite(
                create_single_row_df(warehouse.spark).select(entries)
            )
    return sorted({key.partition("/")[0] for key in stale_keys})


def load_seasonal_means(
    warehouse: Warehouse,
    first_as_of: datetime,
    last_as_of: datetime,
    stations: DataFrame | None = None,
) -> DataFrame:
    """Return all-time station means for the hours of the week forecast from ``first_as_of`` through ``last_as_of``.

    Stored totals are sorted by hour, so Parquet statistics let the scan skip most rows of other hours. Without
    an hourly demand table, rides are joined by short code to ``stations``, which defaults to the current stations.
    """
    num_hours = min(
        (next_full_hour(last_as_of) - next_full_hour(first_as_of)) // HOUR + 1,
        clock.HOURS_PER_WEEK,
    )
    target_hours = [
        next_full_hour(first_as_of) + offset * HOUR for offset in range(num_hours)
    ]
    weekdays = {target.weekday() for target in target_hours}
    is_target_hour = col("day_of_week").isin(weekdays) & col("hour").isin(
        {target.hour for target in target_hours}
    )
    return demand.compute_means_from_totals(
        _load_totals(warehouse, weekdays, stations).filter(is_target_hour)
    )


def _load_totals(
    warehouse: Warehouse, weekdays: Collection[int], stations: DataFrame | None
) -> DataFrame:
    """Return seasonal totals that are up to date for ``weekdays``.

    Without an hourly demand table, totals are computed from the rides. An hour-of-week filter on
    the result is then pushed down to the scan, dropping other rides before any shuffle.
    """
    if not warehouse.table(HOURLY_DEMAND).exists():
        code_owners = warehouse.read(STATIONS) if stations is None else stations
        return demand.compute_seasonal_totals(
            demand.compute_hourly_demand(warehouse.read(TRIPS), code_owners)
        )
    refresh_totals(warehouse, weekdays)
    return warehouse.read(SEASONAL_TOTALS)


def _month_and_weekday(day: Column | str) -> Column:
    return concat_ws("/", clock.month_label(day), weekday(day).cast("string"))
