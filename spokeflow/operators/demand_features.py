"""Feature engineering and train/test splitting for the demand forecaster.

The window functions run over hourly rows. A station has at most one row per hour, so window
partitions do not grow with ride volume.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    sequence,
    timestamp_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from spokeflow.functions import clock
from spokeflow.operators.demand import to_net_flow_series, get_station_key
from spokeflow.storage.scratch import stage

LOOKBACK_DAYS = 90
TEST_FRACTION = 0.2
FILLED_HOURS_PER_TASK = 2**19

LAGS = {"lag_1h": 1, "lag_24h": 24, "lag_168h": 168}
FEATURE_COLUMNS = (
    "hour",
    "day_of_week",
    "is_weekend",
    "capacity",
    "hist_avg_hour_dow",
    *LAGS,
)
TARGET = "net_flow"
BASELINE = "lag_168h"


def build_demand_features(
    hourly: DataFrame, stations: DataFrame, dense: bool = False
) -> DataFrame:
    """Build calendar fields, capacity, the prior seasonal mean and three lag features for each hourly row.

    Lags are row offsets, and idle hours have no row. With ``dense``, idle hours are zero-filled first,
    so lags correspond to elapsed hours. No feature depends on future rows.
    """
    key = get_station_key(hourly)
    series = to_net_flow_series(hourly)
    if dense:
        series = _fill_idle_hours(_repartition_by_filled_hours(stage(series)))
    station_window = Window.partitionBy(key).orderBy("ts")
    # Lead with a hash: sorting is faster with a high-cardinality first column, which the station key alone is not.
    seasonal_key = [key, "day_of_week", "hour"]
    seasonal_window = Window.partitionBy(
        xxhash64(*seasonal_key), *seasonal_key
    ).orderBy("ts")
    prior_weeks_window = seasonal_window.rowsBetween(Window.unboundedPreceding, -1)
    lags = [
        lag(TARGET, offset).over(station_window).alias(name)
        for name, offset in LAGS.items()
    ]
    return (
        series.select("*", *clock.calendar_features("ts"), *lags)
        .withColumn("hist_avg_hour_dow", avg(TARGET).over(prior_weeks_window))
        .join(stations.select("station_id", "short_name", "capacity"), key)
        .select("station_id", "ts", TARGET, *FEATURE_COLUMNS)
    )


def compute_split_cutoff(
    df: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Return one row with ``cutoff_ts``, the exact hour at which the latest ``test_fraction`` of the rows begins.

    The percentile keeps one counter per distinct hour, so the rows do not need to be sorted or ranked.
    """
    cutoff_seconds = expr(
        f"percentile_disc({float(test_fraction)}d) WITHIN GROUP (ORDER BY unix_seconds(ts) DESC)"
    )
    return df.agg(timestamp_seconds(cutoff_seconds.cast("long")).alias("cutoff_ts"))


def chronological_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION
) -> DataFrame:
    """Add ``side`` and ``cutoff_ts``. Rows before the cutoff are ``train``; rows at or after it are ``test``."""
    cutoff = compute_split_cutoff(df, test_fraction).scalar()
    split_label = when(col("ts") < cutoff, "train").otherwise("test")
    return df.select("*", split_label.alias("side"), cutoff.alias("cutoff_ts"))


def approx_split(
    df: DataFrame, test_fraction: float = TEST_FRACTION, rank_error: float = 0.0005
) -> DataFrame:
    """Return one row with an approximate ``cutoff_ts`` and the exact train and test row counts for that cutoff."""
    cutoff = df.agg(
        percentile_approx("ts", 1 - test_fraction, round(1 / rank_error))
    ).scalar()
    counts = df.agg(
        count("*").alias("total_rows"), count_if(col("ts") < cutoff).alias("train_rows")
    )
    test_rows = col("total_rows") - col("train_rows")
    return counts.select(
        "total_rows",
        cutoff.alias("cutoff_ts"),
        "train_rows",
        test_rows.alias("test_rows"),
    )


def _repartition_by_filled_hours(series: DataFrame) -> DataFrame:
    """Repartition by station, choosing the partition count from the size of the gap-filled series.

    Spark would size partitions by the shuffled active hours, which can be a tiny fraction of the rows sorted after filling.
    """
    key = get_station_key(series)
    hour = clock.epoch_hour("ts")
    spans = series.groupBy(key).agg((F.max(hour) - F.min(hour) + 1).alias("hours"))
    n_partitions = math.ceil(
        spans.agg(zeroifnull(F.sum("hours"))).first()[0] / FILLED_HOURS_PER_TASK
    )
    return series.repartition(
        max(n_partitions, series.sparkSession.sparkContext.defaultParallelism), key
    )


def _fill_idle_hours(series: DataFrame) -> DataFrame:
    """Zero-fill the idle hours between each station's rows. Gaps are exploded one week at a time to limit array size."""
    hour = clock.epoch_hour("ts")
    next_active_hour = lead(hour).over(
        Window.partitionBy(get_station_key(series)).orderBy("ts")
    )
    spans = series.withColumns(
        {"first": hour, "last": coalesce(next_active_hour - 1, hour)}
    )
    weeks = spans.withColumn(
        "week", explode(sequence("first", "last", lit(clock.HOURS_PER_WEEK)))
    )
    week_end = least(col("week") + clock.HOURS_PER_WEEK - 1, "last")
    hours = weeks.withColumn("filled", explode(sequence("week", week_end)))
    return hours.select(
        get_station_key(series),
        clock.from_epoch_hour(col("filled")).alias("ts"),
        when(col("filled") == col("first"), col(TARGET)).otherwise(0).alias(TARGET),
    )
