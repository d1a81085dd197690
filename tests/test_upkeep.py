"""Tests for automatic table compaction during ingestion."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from spokeflow.plans import ingest
from spokeflow.queries import polls_sql, streams
from spokeflow.schemas import FEED_POLLS, POLL_LOG, SNAPSHOTS
from spokeflow.storage import table as tables
from spokeflow.storage.table import FileLimits
from tests.building import (
    DAY,
    MINUTE,
    NOW,
    insert_rows,
    make_df,
    make_station_entry,
    make_poll,
    report,
    make_snapshot,
)
from tests.comparing import assert_matches_sql, collect_rows

DAILY_SUMMARY_SQL = f"""
SELECT ts::DATE AS date, count(*) AS snapshots, count(DISTINCT station_id) AS stations,
    sum(num_bikes_available)::BIGINT AS bikes, sum(num_docks_available)::BIGINT AS docks
FROM ({polls_sql.INGEST_LIVE_STATUS}) GROUP BY ALL
"""


def list_parquet_files(warehouse, spec=SNAPSHOTS):
    return set(Path(warehouse.table(spec).folder.path).rglob("*.parquet"))


def test_ingest_compacts_only_partitions_over_small_file_limit(spark, warehouse):
    for minute, day_offsets in enumerate([(1,), (1, 2), (1, 2)]):
        insert_rows(
            warehouse,
            SNAPSHOTS,
            [
                make_snapshot("a", NOW - days_ago * DAY + minute * MINUTE, 1)
                for days_ago in day_offsets
            ],
        )
    files_within_limit = {
        file
        for file in list_parquet_files(warehouse)
        if file.parent.name == "day=2025-06-02"
    }
    for poll_id in range(3):
        poll = make_poll(
            poll_id, [make_station_entry("a")], [report("a", ts=NOW + poll_id * MINUTE)]
        )
        ingest.ingest_polls(
            warehouse, make_df(spark, FEED_POLLS, [poll]), FileLimits(max_small_files=2)
        )
        for spec in (SNAPSHOTS, POLL_LOG):
            assert (
                max(
                    Counter(
                        file.parent for file in list_parquet_files(warehouse, spec)
                    ).values()
                )
                <= 2
            )
    assert (
        len(files_within_limit) == 2
        and files_within_limit <= list_parquet_files(warehouse)
        and len(list_parquet_files(warehouse)) == 4
    )
    assert not list(Path(warehouse.root.path, "_work").rglob("*.parquet"))
    assert collect_rows(
        warehouse.table(SNAPSHOTS).read(provenance=True), "poll_id"
    ) == [(None,)] * 5 + [(0,), (1,), (2,)]


def test_large_partition_compacts_into_multiple_large_files_after_interruption(
    spark, warehouse, monkeypatch, stop_before
):
    monkeypatch.setattr(tables, "MERGED_FILE_BYTES", 0)
    table = warehouse.table(SNAPSHOTS)
    limits = FileLimits(small_bytes=20_000, max_small_files=1)
    shared_fields = {
        name: value
        for name, value in make_snapshot("", NOW, 1).items()
        if name != "station_id"
    }
    for station_numbers in (range(9_000), [-1], [-2]):
        snapshots_df = make_df(
            spark,
            SNAPSHOTS,
            [shared_fields | {"station_id": str(number)} for number in station_numbers],
        )
        table.append(
            snapshots_df.selectExpr("md5(station_id) AS station_id", *shared_fields)
        )
    rows_before = collect_rows(table.read())
    with stop_before(SNAPSHOTS):
        table.compact(limits)
    assert collect_rows(table.read()) == rows_before
    for station_id in "ab":
        insert_rows(warehouse, SNAPSHOTS, [make_snapshot(station_id, NOW, 1)])
    table.compact(limits)
    assert (
        len(list_parquet_files(warehouse)) > 1
        and min(file.stat().st_size for file in list_parquet_files(warehouse)) > 20_000
    )
    assert collect_rows(table.read().filter("length(station_id) > 1")) == rows_before


def test_file_limits_rejects_zero_max_small_files():
    with pytest.raises(ValueError, match="one small file"):
        FileLimits(max_small_files=0)


def test_compacted_streaming_ingest_matches_batch_result(spark, sample_tables):
    daily_summary_df = streams.snapshot_table_upkeep(
        spark, sample_tables, FileLimits(max_small_files=1), batches=4
    )
    assert (
        assert_matches_sql(
            daily_summary_df.drop("small_files"), sample_tables, DAILY_SUMMARY_SQL
        )
        > 0
    )
    assert collect_rows(daily_summary_df.select("small_files").distinct()) == [(1,)]
