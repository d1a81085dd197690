"""Tests for hourly demand aggregation, forecasting features and the train/test split."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, floor, spark_partition_id, timestamp_seconds

from spokeflow.operators.demand import compute_hourly_demand
from spokeflow.operators.demand_features import (
    chronological_split,
    build_demand_features,
)
from spokeflow.schemas import HOURLY_DEMAND, STATIONS, TRIPS
from tests.building import HOUR, at, make_df, make_hourly_row, make_ride, station
from tests.comparing import assert_rows, collect_rows

MONDAY = at("2024-01-01")


def make_demand_features(spark, flows, **options):
    hourly_df = make_df(
        spark,
        HOURLY_DEMAND,
        [
            make_hourly_row("a", MONDAY + hour * HOUR, flow)
            for hour, flow in flows.items()
        ],
    )
    return build_demand_features(
        hourly_df, make_df(spark, STATIONS, [station("a")]), **options
    )


def make_rising_flows(days):
    return {hour: hour % 24 + 100 * (hour // 24) for hour in range(24 * days)}


def test_departures_and_arrivals_are_filtered_independently_by_time_and_code(spark):
    trips = [
        make_ride("over the end", "1.1", "1.1", at("2024-01-31 23:55")),
        make_ride("over the start", "1.1", "1.10", at("2023-12-31 23:55")),
        make_ride("no end", "1.10", None, MONDAY),
        make_ride("backwards", "1.1 ", "1.1", at("2024-02-01 00:05"), minutes=-10),
    ]
    stations_df = make_df(
        spark, STATIONS, [station("a", "1.1"), station("b", "1.10"), station("uncoded")]
    )
    hourly_df = compute_hourly_demand(
        make_df(spark, TRIPS, trips), stations_df, MONDAY, at("2024-02-01")
    )
    assert_rows(
        hourly_df,
        [("a", date(2024, 1, 31), 23, 1, 1, 0), ("b", date(2024, 1, 1), 0, 1, 1, 0)],
    )


def test_hours_before_1970_round_down(spark):
    trips_df = make_df(
        spark, TRIPS, [make_ride("unset clock", "1", None, at("1969-12-31 23:59:59.5"))]
    )
    hourly_df = compute_hourly_demand(
        trips_df, make_df(spark, STATIONS, [station("a", "1")])
    )
    assert_rows(hourly_df, [("a", date(1969, 12, 31), 23, 1, 0, 1)])


def test_lags_use_exact_offsets_and_start_as_null(spark):
    flows = make_rising_flows(10)
    expected = [
        (MONDAY + hour * HOUR, *[flows.get(hour - offset) for offset in (1, 24, 168)])
        for hour in flows
    ]
    assert_rows(
        make_demand_features(spark, flows).select(
            "ts", "lag_1h", "lag_24h", "lag_168h"
        ),
        expected,
    )


def test_seasonal_mean_uses_only_prior_weeks(spark):
    mondays_at_five = make_demand_features(spark, make_rising_flows(21)).filter(
        "hour = 5 AND day_of_week = 0"
    )
    assert collect_rows(mondays_at_five, "net_flow", "hist_avg_hour_dow") == [
        (5, None),
        (705, 5.0),
        (1405, 355.0),
    ]


def test_features_do_not_leak_future_data(spark):
    baseline_df = make_demand_features(spark, make_rising_flows(8))
    assert collect_rows(
        make_demand_features(spark, make_rising_flows(16)).filter(
            col("ts") < MONDAY + 8 * 24 * HOUR
        )
    ) == collect_rows(baseline_df)


def test_lags_are_row_based_unless_missing_hours_are_filled(spark):
    flows = {0: 3, 1: 4, 5: 6}
    assert [
        lag
        for _, lag in collect_rows(make_demand_features(spark, flows), "ts", "lag_1h")
    ] == [None, 3, 4]
    assert [
        lag
        for _, lag in collect_rows(
            make_demand_features(spark, flows, dense=True), "ts", "lag_1h"
        )
    ] == [None, 3, 4, 0, 0, 0]


def test_partitions_are_sized_by_row_count_after_gap_filling(spark):
    station_ids = [f"s{i}" for i in range(2_000)]
    num_hours = 2_000
    hourly_rows = [
        make_hourly_row(station_id, MONDAY + hour * HOUR, 1)
        for station_id in station_ids
        for hour in (0, num_hours - 1)
    ]
    dense_df = build_demand_features(
        make_df(spark, HOURLY_DEMAND, hourly_rows),
        make_df(spark, STATIONS, map(station, station_ids)),
        True,
    )
    partition_sizes = [
        row_count
        for _, row_count in dense_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == len(station_ids) * num_hours
        and max(partition_sizes) < 700_000
    )


@pytest.mark.parametrize(
    "rows, per_hour", [(1, 1), (4, 1), (15, 1), (240, 1), (241, 1), (30, 7), (9, 9)]
)
def test_chronological_split_is_80_20_with_ties_in_test_set(spark, rows, per_hour):
    hours_df = spark.range(rows).select(
        timestamp_seconds(floor(col("id") / per_hour) * 3600).alias("ts")
    )
    train_rows = 4 * rows // 5 // per_hour * per_hour
    splits = [
        split for _, split in collect_rows(chronological_split(hours_df), "ts", "side")
    ]
    assert splits == ["train"] * train_rows + ["test"] * (rows - train_rows)
