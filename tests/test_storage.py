"""Tests for keyed table writes, model persistence and scratch storage."""

from __future__ import annotations

import os
import time
from datetime import timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from spokeflow.errors import ModelNotFoundError, SpokeflowError, WriteConflictError
from spokeflow.models.clustering import Scaler, StationClusterer
from spokeflow.schemas import ANOMALY_FLAGS, SNAPSHOTS, STATIONS, TRIPS
from spokeflow.session import PARQUET_TIMESTAMPS, run_concurrently
from spokeflow.storage import scratch, turns
from spokeflow.storage.files import Location
from spokeflow.storage.warehouse import Warehouse
from tests.building import (
    DAY,
    NOW,
    at,
    insert_rows,
    make_df,
    make_record,
    make_ride,
    make_snapshot,
    station,
    write_tables,
)
from tests.comparing import collect_rows


def make_flag(station_id, version, severity):
    return make_record(ANOMALY_FLAGS, station_id, NOW, "stockout", severity, version)


def make_flags_df(spark, *rows):
    return make_df(spark, ANOMALY_FLAGS, [make_flag(*row) for row in rows])


def read_stored_flags(warehouse):
    return collect_rows(
        warehouse.read(ANOMALY_FLAGS), "station_id", "model_version", "severity_score"
    )


def read_file_contents(directory):
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def test_upsert_replaces_matching_rows_without_rewriting_other_partitions(
    spark, warehouse
):
    table = warehouse.table(ANOMALY_FLAGS)
    table.upsert(
        make_flags_df(spark, ("a", "1", 0.1), ("b", "1", 0.2), ("a", "2", 0.3))
    )
    other_partition_files = {
        path for path in table.read().inputFiles() if "model_version=2/" in path
    }
    for _ in range(2):
        table.upsert(make_flags_df(spark, ("a", "1", 0.9), ("c", "1", 0.8)))
    assert read_stored_flags(warehouse) == [
        ("a", "1", 0.9),
        ("a", "2", 0.3),
        ("b", "1", 0.2),
        ("c", "1", 0.8),
    ]
    assert other_partition_files and other_partition_files <= set(
        table.read().inputFiles()
    )


def test_partition_values_support_special_characters(spark, warehouse):
    versions = ["", "a/b=c", "50%: *", "{x,y}[z]?"]
    for severity in (0.1, 0.2):
        warehouse.table(ANOMALY_FLAGS).upsert(
            make_flags_df(spark, *[("a", version, severity) for version in versions])
        )
    assert read_stored_flags(warehouse) == [
        ("a", version, 0.2) for version in sorted(versions)
    ]


def test_insert_absent_skips_existing_ride_id_across_months(spark, warehouse):
    insert_rows(warehouse, TRIPS, [make_ride("r1", "stored", None, NOW)])
    later_rides = [
        make_ride("r1", "copy", None, NOW + 60 * DAY),
        make_ride("r2", "new", None, NOW + 60 * DAY),
    ]
    warehouse.table(TRIPS).insert_absent(make_df(spark, TRIPS, later_rides))
    assert collect_rows(warehouse.read(TRIPS), "ride_id", "start_station_id") == [
        ("r1", "stored"),
        ("r2", "new"),
    ]


def test_noop_writes_leave_files_unchanged(spark, warehouse):
    table = warehouse.table(ANOMALY_FLAGS)
    table.upsert(make_flags_df(spark, ("a", "1", 0.1)))
    contents_before = read_file_contents(warehouse.root.path)
    table.upsert(make_flags_df(spark))
    table.insert_absent(make_flags_df(spark, ("a", "1", 0.5)))
    assert read_file_contents(warehouse.root.path) == contents_before


def test_new_facts_are_written_once_and_stale_files_do_not_accumulate(
    spark, warehouse, monkeypatch
):
    insert_rows(warehouse, TRIPS, [make_ride("r1", None, None, NOW)])
    for station_id in "abc":
        warehouse.table(STATIONS).upsert(
            make_df(spark, STATIONS, [station(station_id)])
        )
    assert len(list(Path(warehouse.root.path).rglob("*.parquet"))) == 2

    write_calls = []
    monkeypatch.setattr(
        Location,
        "write_parquet",
        lambda location, *_, mode: write_calls.append((location.path, mode)),
    )
    warehouse.table(TRIPS).insert_absent(
        make_df(spark, TRIPS, [make_ride("r2", None, None, NOW)])
    )
    assert write_calls == [(f"{warehouse.root.path}/trips", "append")]


def test_parquet_timestamps_have_statistics_regardless_of_session_config(
    spark, tmp_path
):
    int96_session = spark.newSession()
    int96_session.conf.set(PARQUET_TIMESTAMPS[0], "INT96")
    insert_rows(
        Warehouse(int96_session, str(tmp_path)), SNAPSHOTS, [make_snapshot("a", NOW, 1)]
    )
    (file,) = tmp_path.glob(f"{SNAPSHOTS.name}/day=2025-06-04/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(1).statistics.min == NOW
    assert int96_session.conf.get(PARQUET_TIMESTAMPS[0]) == "INT96"


def test_working_copy_is_created_on_first_write_and_leaves_source_unchanged(
    spark, tmp_path
):
    source = write_tables(
        tmp_path,
        {
            ANOMALY_FLAGS: [
                make_flag("a", "1", 0.1),
                make_flag("b", "1", 0.2),
                make_flag("a", "2", 0.3),
            ]
        },
    )
    contents_before = read_file_contents(source)
    warehouse = Warehouse.working_copy(spark, source, ANOMALY_FLAGS)
    assert len(read_stored_flags(warehouse)) == 3 and not warehouse.exists()
    warehouse.table(ANOMALY_FLAGS).upsert(
        make_flags_df(spark, ("a", "1", 0.8), ("c", "1", 0.9))
    )
    expected = [("a", "1", 0.8), ("a", "2", 0.3), ("b", "1", 0.2), ("c", "1", 0.9)]
    assert (
        read_stored_flags(warehouse) == expected
        and read_file_contents(source) == contents_before
    )
    warehouse.start_from(source, [ANOMALY_FLAGS])
    assert read_stored_flags(warehouse) == expected


def test_snapshot_reads_prune_day_partitions(spark, warehouse):
    midnight = at("2025-06-04")
    microsecond = timedelta(microseconds=1)
    timestamps = [
        midnight - microsecond,
        midnight,
        midnight + DAY - microsecond,
        midnight + DAY,
    ]
    insert_rows(warehouse, SNAPSHOTS, [make_snapshot("a", ts, 1) for ts in timestamps])
    same_partition_df = warehouse.table(SNAPSHOTS).read_beside(
        make_df(spark, SNAPSHOTS, [make_snapshot("a", NOW, 2)])
    )
    time_range_df = warehouse.read(SNAPSHOTS, during=[(NOW, midnight + DAY)])
    assert (
        collect_rows(same_partition_df, "ts")
        == collect_rows(time_range_df, "ts")
        == [(timestamps[1],), (timestamps[2],)]
    )


def test_compaction_rewrites_only_fragmented_partitions(spark, warehouse):
    table = warehouse.table(ANOMALY_FLAGS)
    table.compact()
    rows = [("a", "2", 0.5), *[(station_id, "1", 0.5) for station_id in "bcdefg"]]
    for row in rows:
        table.append(make_flags_df(spark, row))
    (already_compact_file,) = [
        path for path in table.read().inputFiles() if "model_version=2/" in path
    ]
    table.compact()
    assert read_stored_flags(warehouse) == rows
    assert (
        len(table.read().inputFiles()) == 2
        and already_compact_file in table.read().inputFiles()
    )


def test_next_writer_completes_interrupted_overwrite(spark, warehouse, stop_before):
    table = warehouse.table(ANOMALY_FLAGS)
    table.upsert(make_flags_df(spark, ("a", "1", 0.1), ("b", "1", 0.2)))
    with stop_before(ANOMALY_FLAGS):
        table.upsert(make_flags_df(spark, ("a", "1", 0.9)))
    assert read_stored_flags(warehouse) == [("a", "1", 0.1), ("b", "1", 0.2)]
    # Simulate the worst-case crash: the old partition is deleted but the new one is not yet in place.
    for file in Path(table.folder.path).rglob("*.parquet"):
        file.unlink()
    for station_id in "cd":
        table.upsert(make_flags_df(spark, (station_id, "1", 0.3)))
    assert read_stored_flags(warehouse) == [
        ("a", "1", 0.9),
        ("b", "1", 0.2),
        ("c", "1", 0.3),
        ("d", "1", 0.3),
    ]


def test_concurrent_upserts_do_not_lose_rows(spark, warehouse):
    rows = [(station_id, "1", 0.5) for station_id in "abcd"]
    run_concurrently(
        spark,
        [
            partial(warehouse.table(ANOMALY_FLAGS).upsert, make_flags_df(spark, row))
            for row in rows
        ],
    )
    assert read_stored_flags(warehouse) == rows


def test_active_lease_blocks_writers_and_stale_lease_expires(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(turns, "PATIENCE_SECONDS", 0)
    lease_dir = Location(spark, str(tmp_path))
    competing_lease = tmp_path / "claim-of-another-job"
    competing_lease.touch()
    with pytest.raises(WriteConflictError), turns.turn(lease_dir):
        pass
    os.utime(competing_lease, (0, time.time() - turns.EXPIRY_SECONDS - 5))
    with turns.turn(lease_dir), turns.turn(lease_dir):
        assert len(lease_dir.names()) == 2
    assert lease_dir.names() == [competing_lease.name]


@pytest.fixture
def failing_renewals(monkeypatch):
    """Shorten lease timings and return a list of errors; each renewal pops and raises one until it is empty."""
    monkeypatch.setattr(turns, "RENEWAL_SECONDS", 0.2)
    monkeypatch.setattr(turns, "EXPIRY_SECONDS", 4)
    failures = []
    original_write_text = Location.write_text

    def flaky_write_text(location, text=""):
        if failures and "/claims/" in location.path:
            raise failures.pop()
        original_write_text(location, text)

    monkeypatch.setattr(Location, "write_text", flaky_write_text)
    return failures


def test_lease_survives_one_failed_renewal(warehouse, failing_renewals):
    with warehouse.table(ANOMALY_FLAGS).writing():
        failing_renewals.append(OSError("simulated outage"))
        time.sleep(turns.EXPIRY_SECONDS)
    assert not failing_renewals


def test_writer_with_expired_lease_is_cancelled_and_writes_nothing(
    spark, warehouse, failing_renewals
):
    table = warehouse.table(ANOMALY_FLAGS)
    with pytest.raises(WriteConflictError, match="renewed"), table.writing():
        failing_renewals.extend([OSError("simulated outage")] * 99)
        with pytest.raises(Exception) as exc_info:
            spark.range(10**10, numPartitions=1).selectExpr(
                "max(xxhash64(id))"
            ).collect()
        table.append(make_flags_df(spark, ("a", "1", 0.1)))
    assert exc_info.match("cancelled") and not table.exists()


def test_tables_support_non_local_file_system(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.cluster.link./shared", tmp_path.as_uri()
    )
    viewfs_warehouse = Warehouse(spark, "viewfs://cluster/shared/warehouse")
    for severity in (0.1, 0.2):
        viewfs_warehouse.table(ANOMALY_FLAGS).upsert(
            make_flags_df(spark, ("a", "1", severity))
        )
    assert read_stored_flags(viewfs_warehouse) == [("a", "1", 0.2)]


def test_model_save_atomically_replaces_only_matching_version(warehouse):
    first, second, third = [
        StationClusterer(Scaler([0.1], [1 / 3]), [[0.2]], [label], 2, 0.5)
        for label in "abc"
    ]
    for model, version in [(first, "v1"), (second, "../v2"), (third, "v1")]:
        warehouse.models.save(model, version)
    (
        warehouse.models.root
        / f"{first.NAME}/version-v1/000003-stopped/parameters.json"
    ).write_text("{")
    assert [
        warehouse.models.load(StationClusterer, version) for version in ("v1", "../v2")
    ] == [third, second]
    with pytest.raises(ModelNotFoundError, match="v3"):
        warehouse.models.load(StationClusterer, "v3")


def test_staged_files_are_deleted_on_scope_exit(spark):
    with scratch.scratch_scope(), scratch.staged(spark.range(3)) as staged_df:
        files = [
            Location(spark, path)
            for path in staged_df.union(scratch.stage(staged_df)).inputFiles()
        ]
        assert staged_df.count() == 3
    assert files and not any(file.exists() for file in files)


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_on_cluster_uses_checkpoint_dir():
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs://cluster/shared/"}
    )
    assert scratch.create_scratch_folder(session, "stage").path.startswith(
        "hdfs://cluster/shared/stage-"
    )


def test_scratch_folder_on_cluster_raises_without_checkpoint_dir():
    with pytest.raises(SpokeflowError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(make_fake_cluster_session({}), "stage")
