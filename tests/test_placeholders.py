"""Tests for merging placeholder stations into live stations with matching short codes."""

from __future__ import annotations

from pathlib import Path

from spokeflow import schemas
from spokeflow.plans import ingest
from spokeflow.plans.placeholders import merge_placeholders, count_station_history
from spokeflow.schemas import (
    FEED_POLLS,
    HOURLY_DEMAND,
    LOST_CLAIMS,
    SNAPSHOTS,
    STATION_CLUSTERS,
    STATIONS,
)
from tests.building import (
    DAY,
    LONG_AGO,
    NOW,
    insert_rows,
    make_df,
    make_hourly_row,
    make_station_entry,
    make_poll,
    make_record,
    report,
    make_snapshot,
    station,
)
from tests.comparing import assert_rows, collect_rows


def test_merge_accepts_first_non_conflicting_claim_and_records_conflicts(
    spark, warehouse
):
    placeholders = [station(f"legacy:{code}", code) for code in "1234"]
    insert_rows(
        warehouse,
        STATIONS,
        [*placeholders, station("old", "5"), station("legacy:odd", "6")],
    )
    ineligible_entries = [
        make_station_entry(*entry)
        for entry in (
            ("old", "3"),
            ("legacy:x", "3"),
            ("e", "5"),
            ("f", "6"),
            ("g", "3 "),
        )
    ]
    polls = [
        make_poll(
            1,
            [
                make_station_entry("a", "1", capacity=None),
                make_station_entry("b", "1"),
                make_station_entry("a", "2"),
            ],
        ),
        make_poll(
            2,
            [
                make_station_entry("b", "2", lat=1.5),
                make_station_entry("c", "2"),
                make_station_entry("a", "1", name="Renamed"),
                *ineligible_entries,
            ],
        ),
        make_poll(
            3, [make_station_entry("d", "4"), make_station_entry("unnamed", name=None)]
        ),
    ]
    merge_placeholders(warehouse, make_df(spark, FEED_POLLS, polls * 2))
    merged_df = count_station_history(warehouse).select(
        *STATIONS.columns, "replaced_id"
    )
    expected_stations = [
        ("a", "1", "Dock a", None, None, None),
        ("b", "2", "Dock b", 1.5, None, 20),
    ]
    assert_rows(
        merged_df.dropna(subset="replaced_id"),
        [(*row, LONG_AGO, NOW, f"legacy:{row[1]}") for row in expected_stations],
    )
    assert merged_df.count() == 6
    expected_conflicts = [
        ("1", "b", 1, "code taken"),
        ("2", "a", 1, "id taken"),
        ("2", "c", 2, "code taken"),
    ]
    assert_rows(warehouse.read(LOST_CLAIMS), expected_conflicts)


def test_interrupted_merge_resumes_and_unblocks_poll_ingestion(
    spark, warehouse, stop_before
):
    insert_rows(warehouse, STATIONS, [station("legacy:1", "1"), station("other")])
    snapshots = [
        ("legacy:1", 1, 1),
        ("legacy:1", 2, 2),
        ("a", 2, 9),
        ("other", 2, 3),
        ("other", 3, 4),
    ]
    insert_rows(
        warehouse,
        SNAPSHOTS,
        [
            make_snapshot(station_id, NOW - days_ago * DAY, bikes)
            for station_id, days_ago, bikes in snapshots
        ],
    )
    insert_rows(warehouse, HOURLY_DEMAND, [make_hourly_row("legacy:1", NOW, 3)])
    insert_rows(
        warehouse,
        STATION_CLUSTERS,
        [
            make_record(STATION_CLUSTERS, "legacy:1", 0, "x", version, NOW)
            for version in "vw"
        ],
    )
    first_poll, second_poll = (
        make_df(
            spark,
            FEED_POLLS,
            [make_poll(poll_id, [make_station_entry("a", "1")], [report("a")])],
        )
        for poll_id in (1, 2)
    )
    ingest.ingest_polls(warehouse, first_poll)
    unaffected_file = collect_rows(warehouse.table(SNAPSHOTS).files(), "day", "name")[0]

    with stop_before(SNAPSHOTS):
        merge_placeholders(warehouse, first_poll)
    merge_placeholders(warehouse, make_df(spark, FEED_POLLS, []))
    counts_df = count_station_history(warehouse).drop(*list(STATIONS.columns)[1:])
    assert_rows(
        counts_df, [("a", "legacy:1", 1, 2, 0, 0, 2), ("other", None, 0, 2, 0, 0, 0)]
    )
    assert (
        collect_rows(warehouse.table(SNAPSHOTS).files(), "day", "name")[0]
        == unaffected_file
    )
    files_before = set(Path(warehouse.root.path).rglob("*.parquet"))
    merge_placeholders(warehouse, first_poll)
    assert set(Path(warehouse.root.path).rglob("*.parquet")) == files_before

    ingest.ingest_polls(warehouse, second_poll)
    assert collect_rows(warehouse.read(schemas.POLL_LOG), "poll_id", "accepted") == [
        (1, False),
        (2, True),
    ]
    assert collect_rows(
        warehouse.read(SNAPSHOTS).filter("station_id = 'a'"), "num_bikes_available"
    ) == [(1,), (5,), (9,)]
