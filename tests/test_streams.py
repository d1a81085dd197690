"""Tests for stream recovery from micro-batch failures and for late or duplicate input."""

from __future__ import annotations

import itertools
from datetime import date

import pyarrow.parquet as pq
import pytest

from spokeflow import schemas
from spokeflow.plans.hourly import ensure_hourly
from spokeflow.schemas import (
    FEED_POLLS,
    HOURLY_DEMAND,
    SNAPSHOTS,
    STATIONS,
    TRIP_ARCHIVES,
    TRIP_ROWS,
    TRIPS,
)
from spokeflow.streaming import polls, rides, snapshots
from spokeflow.streaming.batches import StreamSettings, read_landing_stream
from spokeflow.streaming.replay import replay
from tests.building import (
    DAY,
    MINUTE,
    NOW,
    make_arrow_table,
    insert_rows,
    make_df,
    make_station_entry,
    make_poll,
    report,
    make_ride,
    make_snapshot,
    station,
)
from tests.comparing import assert_rows, collect_rows


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write rows to the landing directory, then run a stream from its checkpoint until all input is processed."""
    landing_dir = tmp_path / "landing"
    file_counter = itertools.count()
    landing_dir.mkdir()

    def write_and_process(start_query, spec, rows, **options):
        if rows:
            pq.write_table(
                make_arrow_table(spec, rows),
                landing_dir / f"{next(file_counter)}.parquet",
            )
        source_df = read_landing_stream(spark, str(landing_dir), spec)
        start_query(
            warehouse,
            source_df,
            StreamSettings(str(tmp_path / "checkpoint")),
            **options,
        ).awaitTermination()

    return write_and_process


def make_trip_row(row_no, ride_id, station_code, started_at):
    return make_ride(
        ride_id,
        station_code,
        None,
        started_at,
        yyyymm="202506",
        file_name="a.csv",
        row_no=row_no,
    )


def test_late_and_duplicate_reports_are_stored_exactly_once(
    warehouse, deliver, stop_before
):
    initial_polls = [
        make_poll(1, [make_station_entry("a")], [report("b", 1)]),
        make_poll(
            2, [make_station_entry("a"), make_station_entry("b")], [report("b", 2)]
        ),
    ]
    with stop_before(SNAPSHOTS):
        deliver(polls.ingest_status, FEED_POLLS, initial_polls)
    late_poll = make_poll(
        3, [make_station_entry("a")], [report("b", 3), report("b", 4, NOW - 30 * DAY)]
    )
    deliver(
        polls.ingest_status,
        FEED_POLLS,
        [*initial_polls, late_poll, make_poll(4, "<html>", "<html>")],
    )
    stored_df = warehouse.table(SNAPSHOTS).read(provenance=True)
    assert collect_rows(stored_df, "ts", "num_bikes_available", "poll_id") == [
        (NOW - 30 * DAY, 4, 3),
        (NOW, 2, 2),
    ]
    assert collect_rows(
        warehouse.read(schemas.POLL_LOG).filter("NOT accepted"), "poll_id"
    ) == [(1,), (4,)]


def test_ride_is_counted_once_after_crash_between_aggregation_and_trip_write(
    warehouse, deliver, stop_before
):
    insert_rows(warehouse, STATIONS, [station("a", "1")])
    insert_rows(warehouse, TRIPS, [make_ride("stored", "1", None, NOW)])
    with stop_before(TRIPS):
        deliver(
            rides.maintain_hourly_demand,
            TRIP_ROWS,
            [make_trip_row(1, "stored", "1", NOW), make_trip_row(2, "new", "1", NOW)],
        )
    next_batch = [
        make_trip_row(3, "new", "1", NOW - DAY),
        make_trip_row(4, "late", "1", NOW - 60 * DAY),
        make_trip_row(5, None, "1", NOW),
    ]
    deliver(rides.maintain_hourly_demand, TRIP_ROWS, next_batch)
    expected = [
        ("a", date(2025, 4, 5), 14, 1, 0, 1),
        ("a", date(2025, 6, 4), 14, 2, 0, 2),
    ]
    assert_rows(warehouse.read(HOURLY_DEMAND), expected)
    assert collect_rows(warehouse.read(TRIPS), "ride_id") == [
        ("late",),
        ("new",),
        ("stored",),
    ]


def test_features_are_appended_once_if_stream_crashes_before_saving_history(
    warehouse, deliver, stop_before
):
    insert_rows(warehouse, STATIONS, [station("a")])
    deliver(snapshots.describe_snapshots, SNAPSHOTS, [make_snapshot("a", NOW, 2)])
    with stop_before(schemas.STOCK_HISTORY):
        deliver(
            snapshots.describe_snapshots,
            SNAPSHOTS,
            [make_snapshot("a", NOW + MINUTE, 6)],
        )
    deliver(
        snapshots.describe_snapshots,
        SNAPSHOTS,
        [make_snapshot(station_id, NOW + 7 * DAY, 9) for station_id in ("a", "stray")],
    )
    features = collect_rows(
        warehouse.read(schemas.SNAPSHOT_FEATURES),
        "ts",
        "rate_of_change",
        "hist_avg_hour_dow",
    )
    assert features == [
        (NOW, None, None),
        (NOW + MINUTE, 4, 2.0),
        (NOW + 7 * DAY, 3, 4.0),
    ]


def test_late_snapshot_is_counted_but_does_not_overwrite_newer_state(
    warehouse, deliver, stop_before
):
    deliver(
        snapshots.maintain_status_board,
        SNAPSHOTS,
        [make_snapshot("a", NOW, 2), make_snapshot("silent", NOW, 7)],
    )
    with stop_before(schemas.STATUS_BOARD):
        deliver(
            snapshots.maintain_status_board,
            SNAPSHOTS,
            [make_snapshot("a", NOW - 30 * DAY, 9)],
        )
    deliver(snapshots.maintain_status_board, SNAPSHOTS, [])
    status_rows = collect_rows(
        warehouse.read(schemas.STATUS_BOARD),
        "station_id",
        "num_bikes_available",
        "reports",
    )
    assert status_rows == [("a", 2, 2), ("silent", 7, 1)]


def test_late_ride_rewrites_only_affected_partitions_and_replay_is_idempotent(
    warehouse, deliver
):
    insert_rows(warehouse, STATIONS, [station("a", "1")])
    insert_rows(
        warehouse,
        TRIPS,
        [
            make_ride(f"r{days_ago}", "1", None, NOW - days_ago * DAY)
            for days_ago in range(4)
        ],
    )
    ensure_hourly(warehouse)
    files_before = set(
        collect_rows(warehouse.table(HOURLY_DEMAND).files(), "day", "name")
    )
    overnight_ride = make_trip_row(1, "late", "1", NOW - 2 * DAY) | {
        "end_station_id": "1",
        "ended_at": NOW - DAY,
    }
    for _ in range(2):
        deliver(rides.maintain_hourly_demand, TRIP_ROWS, [overnight_ride])
        expected = [(1, 1, 0), (2, 2, 0), (3, 1, 1), (4, 1, 0)]
        assert_rows(
            warehouse.read(HOURLY_DEMAND).selectExpr(
                "day(date)", "departures", "arrivals"
            ),
            expected,
        )
    changed_files = files_before ^ set(
        collect_rows(warehouse.table(HOURLY_DEMAND).files(), "day", "name")
    )
    assert {day for day, _ in changed_files} == {date(2025, 6, 2), date(2025, 6, 3)}


def test_replay_with_few_keys_emits_one_batch_per_key_despite_skew(spark):
    batches = []

    def start_query(stream_df, settings):
        return settings.start(
            stream_df,
            lambda batch_df, _: batches.append(
                collect_rows(batch_df.distinct(), "poll_id")
            ),
        )

    replay(
        make_df(
            spark, FEED_POLLS, [make_poll(1), *[make_poll(2)] * 5000, make_poll(3)]
        ),
        FEED_POLLS,
        ["poll_id"],
        start_query,
        12,
    )
    assert batches == [[(1,)], [(2,)], [(3,)]]


def test_stream_with_trigger_interval_stays_active_and_processes_new_files(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    settings = StreamSettings(str(tmp_path / "checkpoint"), interval="1 second")
    query = snapshots.maintain_status_board(
        warehouse, read_landing_stream(spark, str(landing_dir), SNAPSHOTS), settings
    )
    try:
        query.processAllAvailable()
        pq.write_table(
            make_arrow_table(SNAPSHOTS, [make_snapshot("a", NOW, 2)]),
            tmp_path / "arriving.parquet",
        )
        (tmp_path / "arriving.parquet").rename(landing_dir / "0.parquet")
        query.processAllAvailable()
        assert query.isActive and collect_rows(
            warehouse.read(schemas.STATUS_BOARD), "station_id"
        ) == [("a",)]
    finally:
        query.stop()


def test_replay_emits_all_rows_in_order_across_batches(spark):
    batches = []

    def start_query(stream_df, settings):
        return settings.start(
            stream_df,
            lambda batch_df, batch_info: batches.append(
                (batch_info, collect_rows(batch_df, "poll_id"))
            ),
        )

    replay(
        make_df(spark, FEED_POLLS, [make_poll(i % 50) for i in range(100)]),
        FEED_POLLS,
        ["poll_id"],
        start_query,
        4,
    )
    assert [batch_info.batch_id for batch_info, _ in batches] == [0, 1, 2, 3]
    assert len({batch_info.stream_id for batch_info, _ in batches} - {None}) == 1
    assert [row for _, rows in batches for row in rows] == [
        (i // 2,) for i in range(100)
    ]
