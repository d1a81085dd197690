"""Tests that job cost scales with the batch or query rather than with the size of the stored tables."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql.functions import expr, lit

from spokeflow.operators import bloom, deliveries, demand
from spokeflow.plans import hourly, scoring, seasons, versions
from spokeflow.queries import dashboard, stock
from spokeflow.schemas import (
    ANOMALY_FLAGS,
    HOURLY_DEMAND,
    PREDICTIONS,
    REJECTED_RIDES,
    SEASONAL_TOTALS,
    SNAPSHOTS,
    STATIONS,
    TRIP_ROWS,
    TRIPS,
)
from spokeflow.storage.warehouse import Warehouse
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    at,
    insert_rows,
    make_df,
    make_hourly_row,
    make_record,
    make_ride,
    station,
)
from tests.comparing import assert_rows, collect_rows
from tests.measuring import measured, corrupt_other_partitions

STORED_ROWS = 200_000


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def make_numbered_rows(spark, spec, id_range, day):
    """Generate synthetic rows with the row ID in every string column and all timestamps at noon UTC on ``day``."""
    exprs_by_type = {
        "string": "'no ' || id",
        "timestamp": f"TIMESTAMP '{day} 12:00:00Z'",
    }
    columns = [
        f"CAST({exprs_by_type.get(dtype, 1)} AS {dtype}) AS {name}"
        for name, dtype in spec.columns.items()
    ]
    return spark.range(id_range.start, id_range.stop).selectExpr(*columns)


@pytest.mark.parametrize(
    "spec, day",
    [(TRIPS, "2025-05-20"), (SNAPSHOTS, "2025-02-01")],
    ids=["trips", "snapshots"],
)
def test_insert_absent_shuffle_scales_with_batch_size(
    no_broadcasts, tmp_path, spec, day
):
    table = Warehouse(no_broadcasts, str(tmp_path)).table(spec)
    table.append(
        make_numbered_rows(no_broadcasts, spec, range(STORED_ROWS), "2025-02-01")
    )
    for half_size in (100, 2_000):
        batch_df = make_numbered_rows(
            no_broadcasts,
            spec,
            range(STORED_ROWS - half_size, STORED_ROWS + half_size),
            day,
        )
        with measured(no_broadcasts) as metrics:
            table.insert_absent(batch_df)
        assert 0 < metrics["shuffled"] <= 5 * half_size
        assert (
            table.read().count()
            == table.read().select(*spec.key).distinct().count()
            == STORED_ROWS + half_size
        )


@pytest.mark.parametrize(
    "max_blocks, most", [(2**20, 5_020), (100, 5_020), (10, STORED_ROWS)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    no_broadcasts, monkeypatch, max_blocks, most
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BLOCKS", max_blocks)
    stored_df = no_broadcasts.range(STORED_ROWS)
    batch_df = no_broadcasts.range(0, STORED_ROWS, 40)
    filtered_df = bloom.bloom_filter_keys(stored_df, batch_df, ["id"], batch_df.count())
    assert (
        filtered_df.filter("id % 40 = 0").count()
        == 5_000
        <= filtered_df.count()
        <= most
    )


def test_classifying_delivery_with_unique_ride_ids_shuffles_each_record_once(
    spark, warehouse
):
    insert_rows(warehouse, STATIONS, [station("a", "1")])
    warehouse.table(TRIPS).append(
        make_numbered_rows(spark, TRIPS, range(50), "2025-02-01")
    )
    constant_columns = dict.fromkeys(
        [*deliveries.FILE_ORDER, *deliveries.STATION_CODE_COLUMNS], lit("1")
    )
    delivery_df = make_numbered_rows(
        spark, TRIP_ROWS, range(20_000), "2025-05-20"
    ).withColumns(constant_columns)
    delivery_df = delivery_df.withColumn("row_no", expr("bigint(substr(ride_id, 4))"))
    with measured(spark) as metrics:
        stored_dfs = map(warehouse.read, (TRIPS, STATIONS, REJECTED_RIDES))
        outcomes = (
            deliveries.with_outcomes(delivery_df, deliveries.FILE_ORDER, *stored_dfs)
            .groupBy("outcome")
            .count()
            .collect()
        )
    assert dict(outcomes) == {"duplicate": 50, "inserted": 19_950}
    assert metrics["shuffled"] < 30_000


def test_table_copy_avoids_shuffle_and_is_independent_of_source(
    spark, warehouse, tmp_path
):
    source = warehouse.table(TRIPS)
    copy = Warehouse(spark, str(tmp_path / "copy")).table(TRIPS)
    insert_rows(
        warehouse,
        TRIPS,
        [
            make_ride(f"r{days_ago}", "1", "2", NOW - days_ago * DAY)
            for days_ago in range(3)
        ],
    )
    with measured(spark) as metrics:
        copy.copy_from(source)
    assert metrics["shuffled"] == 0 and collect_rows(copy.read()) == collect_rows(
        source.read()
    )
    assert collect_rows(copy.files(), "start_day", "end_day") == collect_rows(
        source.files(), "start_day", "end_day"
    )
    copy.append(make_df(spark, TRIPS, [make_ride("new", "1", "2", NOW)]))
    assert (source.read().count(), copy.read().count()) == (3, 4)


def test_rebuild_days_reads_only_affected_partitions_and_includes_long_rides(
    spark, warehouse
):
    insert_rows(warehouse, STATIONS, [station("a", "1")])
    week_long_ride = make_ride("week", "1", "1", at("2025-05-03 08:00"), 7 * 24 * 60)
    negative_duration_ride = make_ride(
        "backwards", "1", "1", at("2025-05-20 08:00"), -10 * 24 * 60
    )
    daily_rides = [
        make_ride(f"r{day}", "1", None, at(f"2025-05-{day:02} 08:00"))
        for day in range(8, 13)
    ]
    insert_rows(
        warehouse, TRIPS, [week_long_ride, negative_duration_ride, *daily_rides]
    )
    hourly.rebuild_hourly(warehouse)
    late_rides = [make_ride("late", "1", None, at("2025-05-10 08:30"))]
    insert_rows(warehouse, TRIPS, late_rides)
    assert [
        corrupt_other_partitions(warehouse.table(spec), lambda name: "05-10" in name)
        for spec in (TRIPS, HOURLY_DEMAND)
    ] == [4, 6]
    hourly.rebuild_days(warehouse, make_df(spark, TRIPS, late_rides))
    rebuilt_df = warehouse.read(
        HOURLY_DEMAND, during=[(at("2025-05-10"), at("2025-05-11"))]
    )
    assert_rows(rebuilt_df, [("a", date(2025, 5, 10), 8, 2, 2, 0)])


def test_refresh_recomputes_only_changed_months_and_scoring_skips_hourly_rows(
    spark, warehouse, stop_before
):
    target_hour = NOW + 30 * MINUTE
    history = [
        make_hourly_row("a", target_hour - 7 * weeks * DAY, weeks)
        for weeks in range(1, 12)
    ]
    insert_rows(warehouse, STATIONS, [station("a")])
    insert_rows(
        warehouse,
        HOURLY_DEMAND,
        [*history, make_hourly_row("a", target_hour - 7 * DAY + HOUR, 99)],
    )
    assert seasons.refresh_totals(warehouse) == ["202503", "202504", "202505"]
    assert seasons.refresh_totals(warehouse) == []
    expected_df = demand.compute_seasonal_means(warehouse.read(HOURLY_DEMAND)).drop(
        "observed_hours"
    )
    assert_rows(
        seasons.load_seasonal_means(warehouse, NOW - 30 * DAY, NOW),
        collect_rows(expected_df),
    )

    files_before = set(
        collect_rows(warehouse.table(SEASONAL_TOTALS).files(), "yyyymm", "name")
    )
    warehouse.table(HOURLY_DEMAND).upsert(
        make_df(spark, HOURLY_DEMAND, [history[0] | {"net_flow": 23}])
    )
    assert (
        corrupt_other_partitions(
            warehouse.table(HOURLY_DEMAND), lambda name: "day=2025-05" in name
        )
        == 7
    )
    with stop_before(SEASONAL_TOTALS):
        seasons.refresh_totals(warehouse)
    assert seasons.refresh_totals(warehouse) == ["202505"]
    files_after = set(
        collect_rows(warehouse.table(SEASONAL_TOTALS).files(), "yyyymm", "name")
    )
    assert {month for month, _ in files_before ^ files_after} == {"202505"}

    corrupt_other_partitions(warehouse.table(HOURLY_DEMAND), lambda name: False)
    assert collect_rows(
        scoring.load_live_features(warehouse, NOW), "hist_avg_hour_dow"
    ) == [(8.0,)]


def test_scoring_without_stored_demand_shuffles_only_rides_in_target_hour_of_week(
    spark, warehouse
):
    target_hour, codes = NOW + 30 * MINUTE, "12345"
    insert_rows(warehouse, STATIONS, [station(f"s{code}", code) for code in codes])
    rides = [
        make_ride(f"{code}/{hours_ago}", code, None, target_hour - hours_ago * HOUR)
        for code in codes
        for hours_ago in range(1, 337)
    ]
    arriving_ride = make_ride("arriving", "2", "1", target_hour - 70 * DAY - 5 * MINUTE)
    insert_rows(
        warehouse,
        TRIPS,
        [
            *rides,
            arriving_ride,
            make_ride("stray", "unknown", None, target_hour - 7 * DAY),
        ],
    )
    with measured(spark) as metrics:
        means = collect_rows(
            scoring.load_live_features(warehouse, NOW),
            "station_id",
            "hist_avg_hour_dow",
        )
    assert means == [("s1", 1 / 3), *[(f"s{code}", 1.0) for code in codes[1:]]]
    assert metrics["shuffled"] < len(rides) / 10

    means_from_rides = collect_rows(
        seasons.load_seasonal_means(warehouse, NOW, NOW + 12 * HOUR)
    )
    hourly.rebuild_hourly(warehouse)
    assert (
        collect_rows(seasons.load_seasonal_means(warehouse, NOW, NOW + 12 * HOUR))
        == means_from_rides
    )


def test_forecast_evaluation_prunes_trip_partitions_to_served_days(
    spark, warehouse, capsys
):
    hour = at("2025-05-10 08:00")
    insert_rows(warehouse, STATIONS, [station("a", "1")])
    arriving_ride = make_ride("overnight", None, "1", hour - DAY, 24 * 60)
    insert_rows(
        warehouse,
        TRIPS,
        [
            arriving_ride,
            *[make_ride(f"r{n}", "1", None, hour - n // 3 * DAY) for n in range(27)],
        ],
    )
    forecasts = [
        ("a", hour, 1.5, "served", NOW),
        ("a", hour - 2 * DAY, 9.0, "unserved", NOW - DAY),
    ]
    insert_rows(
        warehouse, PREDICTIONS, [make_record(PREDICTIONS, *row) for row in forecasts]
    )
    assert (
        corrupt_other_partitions(
            warehouse.table(TRIPS), lambda name: name.endswith(("05-10", "05-03"))
        )
        == 7
    )

    joined_df = dashboard.predicted_vs_actual(spark, warehouse.root.path)
    joined_df.explain("formatted")
    assert re.search(
        r"PartitionFilters: \[.*start_day#.*end_day#", capsys.readouterr().out
    )
    assert_rows(joined_df, [("a", hour, "served", 1.5, 2)])
    assert_rows(
        dashboard.station_forecast_errors(spark, warehouse.root.path),
        [("a", 1, 0.5, 1.0)],
    )
    assert stock.proxy_vs_trip_flow(spark, warehouse.root.path).collect() == []


def test_served_version_is_read_from_parquet_footers_and_ties_use_highest_version(
    spark, warehouse
):
    table = warehouse.table(PREDICTIONS)
    assert versions.get_served_version(table) is None
    insert_rows(warehouse, PREDICTIONS, [])
    assert versions.get_served_version(table) is None
    insert_rows(
        warehouse, PREDICTIONS, [make_record(PREDICTIONS, "a", NOW, 1.0, "", NOW - DAY)]
    )
    assert versions.get_served_version(table).model_version == ""

    writes = [
        ("9", NOW, NOW - HOUR),
        ("02", NOW, NOW),
        ("1/b", NOW - DAY, NOW),
        ("1/b", NOW, NOW - 9 * DAY),
    ]
    insert_rows(
        warehouse,
        PREDICTIONS,
        [
            make_record(PREDICTIONS, "a", hour, 1.0, version, generated_at)
            for version, hour, generated_at in writes
        ],
    )
    assert (
        corrupt_other_partitions(table, lambda name: "1%2Fb" in name, footers_too=False)
        == 3
    )
    assert (
        collect_rows(
            dashboard.latest_predictions(spark, warehouse.root.path), "model_version"
        )
        == [("1/b",)] * 2
    )
    corrupt_other_partitions(table, lambda name: False, footers_too=False)
    assert scoring.get_served_forecast_version(warehouse) == "1/b"
    summaries = collect_rows(
        dashboard.latest_model_versions(spark, warehouse.root.path)
    )
    assert summaries[:2] == [
        (ANOMALY_FLAGS.name, None, None, 0),
        (PREDICTIONS.name, "1/b", NOW, 2),
    ]


def test_training_derives_hourly_demand_from_rides_without_station_lookup(warehouse):
    since = at("2025-06-03 00:00")
    insert_rows(warehouse, STATIONS, [station("a", "1"), station("b", "2")])
    insert_rows(
        warehouse,
        TRIPS,
        [
            make_ride("across", "1", "2", since - MINUTE),
            make_ride("to nowhere", "1", "9", NOW),
        ],
    )
    hourly_df = hourly.read_hourly_by_any_key(warehouse, since)
    assert not set(hourly_df.inputFiles()) & set(warehouse.read(STATIONS).inputFiles())
    assert_rows(
        hourly_df.select("short_name", "net_flow"), [("2", -1), ("1", 1), ("9", -1)]
    )
    expected = collect_rows(demand.with_station_id(hourly_df, warehouse.read(STATIONS)))
    hourly.rebuild_hourly(warehouse)
    assert_rows(hourly.read_hourly_by_any_key(warehouse, since), expected)


def test_writes_sort_hourly_demand_by_key_but_leave_trips_unsorted(warehouse):
    keys = ["c", "a", "b"]
    rides = [make_ride(key, "1", "2", NOW) for key in keys]
    hourly_rows = [make_hourly_row(key, NOW, 1) for key in keys]
    tables = {TRIPS: rides, HOURLY_DEMAND: hourly_rows}
    for spec, rows in tables.items():
        warehouse.table(spec).append(make_df(warehouse.spark, spec, rows).coalesce(1))
    assert [[row[0] for row in warehouse.read(spec).collect()] for spec in tables] == [
        keys,
        sorted(keys),
    ]
