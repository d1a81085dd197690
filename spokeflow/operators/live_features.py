"""Live features for the next-hour demand forecast.

Trips are published weeks late, so the three lags are estimated from snapshots: the decrease in stock
so far this hour, and over the target hour a day and a week ago. A lag with a missing reading falls
back to the station's seasonal mean. All six readings come from one pass over the snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    struct,
    weekday,
)

from spokeflow.functions import clock
from spokeflow.operators.demand import compute_seasonal_means
from spokeflow.operators.demand_features import FEATURE_COLUMNS, LAGS
from spokeflow.operators.readings import (
    TOLERANCE,
    join_probes_to_snapshots,
    nearest_reading,
)
from spokeflow.partitioning import Period
from spokeflow.periods import as_utc, next_full_hour
from spokeflow.session import create_single_row_df

HOUR_OF_WEEK = ["day_of_week", "hour"]


def build_live_features(
    stations: DataFrame, snapshots: DataFrame, hourly: DataFrame, as_of: datetime
) -> DataFrame:
    """Build features for the first full hour after ``as_of``, one row per station with a known capacity."""
    return build_features_from_means(
        stations, snapshots, compute_seasonal_means(hourly), as_of
    )


def build_features_from_means(
    stations: DataFrame, snapshots: DataFrame, means: DataFrame, as_of: datetime
) -> DataFrame:
    """Build the same features as :func:`build_live_features` from precomputed seasonal means."""
    target_ts = next_full_hour(as_of)
    target_means = means.filter(
        (col("hour") == target_ts.hour) & (col("day_of_week") == target_ts.weekday())
    )
    requests = _build_station_requests(stations, [as_of]).join(
        target_means.drop(*HOUR_OF_WEEK), "station_id", "left"
    )
    matches = join_probes_to_snapshots(
        _filter_to_lag_periods(snapshots, as_of, as_of),
        _build_shared_probes(stations.sparkSession, [as_of]),
    )
    return _with_lags(requests, matches).select(
        "station_id", "target_ts", *FEATURE_COLUMNS
    )


def replay_live_features(
    stations: DataFrame,
    snapshots: DataFrame,
    hourly: DataFrame,
    as_of_times: Sequence[datetime],
) -> DataFrame:
    """Rebuild point-in-time live features for each of ``as_of_times``, excluding any later data."""
    spark = stations.sparkSession
    calendar = broadcast(
        _with_target(_explode_as_of(create_single_row_df(spark), as_of_times))
    )
    means = (
        hourly.filter(
            col("hour").isin({next_full_hour(as_of).hour for as_of in as_of_times})
        )
        .withColumn("day_of_week", weekday("date"))
        .join(calendar, HOUR_OF_WEEK)
        .filter(col("date") < clock.utc_date("as_of"))
        .groupBy("station_id", "as_of")
        .agg(avg("net_flow").alias("hist_avg_hour_dow"))
    )
    requests = _build_station_requests(stations, as_of_times).join(
        means, ["station_id", "as_of"], "left"
    )
    matches = join_probes_to_snapshots(
        _filter_to_lag_periods(snapshots, min(as_of_times), max(as_of_times)),
        _build_shared_probes(spark, as_of_times),
    )
    visible_matches = matches.filter(col("ts") <= col("as_of"))
    return _with_lags(requests, visible_matches).select(
        "station_id", "as_of", "target_ts", *FEATURE_COLUMNS
    )


def build_poll_features(
    requests: DataFrame,
    snapshots: DataFrame,
    means: DataFrame,
    period: tuple[datetime, datetime],
) -> DataFrame:
    """Build live features for ``requests`` (station_id, capacity, as_of, poll_id), whose times lie in ``period``.

    Each request uses only snapshots whose ``poll_id`` is null or no greater than its own. ``means``
    holds the seasonal means for every hour of the week.
    """
    probes = _build_probes(
        requests.select("station_id", "as_of", col("poll_id").alias("asking_poll"))
    )
    matches = join_probes_to_snapshots(
        _filter_to_lag_periods(snapshots, *period), probes, on=["station_id"]
    )
    visible_matches = matches.filter(
        col("poll_id").isNull() | (col("poll_id") <= col("asking_poll"))
    )
    with_means = _with_target(requests).join(
        means, ["station_id", *HOUR_OF_WEEK], "left"
    )
    return _with_lags(with_means, visible_matches).select(
        "station_id", "poll_id", "as_of", "target_ts", *FEATURE_COLUMNS
    )


def get_lag_periods(min_as_of: datetime, max_as_of: datetime) -> list[Period]:
    """Return, for each lag, the period whose snapshots can affect features from ``min_as_of`` to ``max_as_of``."""
    start = next_full_hour(min_as_of) - TOLERANCE
    end = next_full_hour(max_as_of) + timedelta(hours=1, microseconds=1) + TOLERANCE
    return [
        (start - timedelta(hours=hours), end - timedelta(hours=hours))
        for hours in LAGS.values()
    ]


def _explode_as_of(df: DataFrame, as_of_times: Sequence[datetime]) -> DataFrame:
    return df.withColumn(
        "as_of", explode(lit(sorted({as_utc(as_of) for as_of in as_of_times})))
    )


def _with_target(requests: DataFrame) -> DataFrame:
    with_target_ts = requests.withColumn("target_ts", clock.next_full_hour("as_of"))
    return with_target_ts.select("*", *clock.calendar_features("target_ts"))


def _build_station_requests(
    stations: DataFrame, as_of_times: Sequence[datetime]
) -> DataFrame:
    return _with_target(
        _explode_as_of(stations.select("station_id", "capacity").dropna(), as_of_times)
    )


def _build_shared_probes(
    spark: SparkSession, as_of_times: Sequence[datetime]
) -> DataFrame:
    """Build and broadcast the probes shared by all stations: six rows per as-of time, regardless of data size."""
    return broadcast(
        _build_probes(
            _explode_as_of(create_single_row_df(spark), as_of_times).select("as_of")
        )
    )


def _build_probes(requests: DataFrame) -> DataFrame:
    """Build a start (``opening``) and an end probe for each lag. The current hour ends at ``as_of``."""
    target_ts = clock.next_full_hour("as_of")
    probes = []
    for lag, hours in LAGS.items():
        start = clock.add_hours(target_ts, -hours)
        end = least(clock.add_hours(target_ts, 1 - hours), "as_of")
        probes += [_probe_struct(lag, True, start), _probe_struct(lag, False, end)]
    return requests.select("*", inline(array(*probes)))


def _probe_struct(lag: str, is_opening: bool, probe_ts: Column) -> Column:
    return struct(
        lit(lag).alias("lag"),
        lit(is_opening).alias("opening"),
        probe_ts.alias("probe_ts"),
    )


def _filter_to_lag_periods(
    snapshots: DataFrame, min_as_of: datetime, max_as_of: datetime
) -> DataFrame:
    """Filter on literal time bounds around the probes; unlike the join, they push down to the Parquet scan."""
    return snapshots.filter(
        reduce(
            or_,
            [
                clock.in_range("ts", *period)
                for period in get_lag_periods(min_as_of, max_as_of)
            ],
        )
    )


def _with_lags(requests: DataFrame, matches: DataFrame) -> DataFrame:
    def stock_decrease(lag: str) -> Column:
        is_lag = col("lag") == lag
        return nearest_reading(is_lag & col("opening")).cast(
            "double"
        ) - nearest_reading(is_lag & ~col("opening"))

    flow_proxies = matches.groupBy("station_id", "as_of").agg(
        *[stock_decrease(lag).alias(lag) for lag in LAGS]
    )
    seasonal_mean = coalesce("hist_avg_hour_dow", lit(0.0))
    imputed_cols = {
        "hist_avg_hour_dow": seasonal_mean,
        **{lag: coalesce(lag, seasonal_mean) for lag in LAGS},
    }
    return requests.join(flow_proxies, ["station_id", "as_of"], "left").withColumns(
        imputed_cols
    )
