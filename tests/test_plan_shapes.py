"""Tests for physical plan properties that matter on a large cluster, with automatic broadcast joins disabled."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from spokeflow.operators import gates
from spokeflow.queries import dashboard, demand, polls, stock, usage
from spokeflow.queries.catalog import all_queries
from spokeflow.schemas import FEED_POLLS, SNAPSHOTS, STATIONS, TRIP_ARCHIVES
from spokeflow.sources import feeds
from spokeflow.storage.warehouse import read_table
from tests.building import DAY, NOW, insert_rows, make_snapshot, station

READ_ONLY = [
    query
    for query in all_queries().values()
    if query.__module__ in (dashboard.__name__, stock.__name__)
]


@pytest.fixture(scope="module")
def large_cluster(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")
    return session


@pytest.fixture
def plan_of(large_cluster, sample_tables, capsys):
    def explain_query(query, mode="simple"):
        query(large_cluster, sample_tables).explain(mode)
        return capsys.readouterr().out

    return explain_query


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize("query", READ_ONLY, ids=lambda query: query.__name__)
def test_queries_avoid_cartesian_products_nested_loop_joins_and_python_udfs(
    plan_of, query
):
    assert not re.search(
        "CartesianProduct|NestedLoop|Python|InPandas|InArrow", plan_of(query)
    )


def test_hourly_demand_uses_single_scan_with_column_pruning_and_partial_aggregation(
    plan_of,
):
    plan = plan_of(demand.hourly_endpoint_counts)
    assert plan.count("FileScan") == count_shuffles(plan) == 1
    assert "partial_sum" in plan and "ride_id" not in plan


def test_demand_feature_windows_and_station_lookup_share_one_shuffle(plan_of):
    """Expect one shuffle each for ride endpoints, hourly rows and stations."""
    assert count_shuffles(plan_of(demand.demand_features)) == 3


def test_growing_tables_are_not_explicitly_broadcast(plan_of):
    for query in (
        demand.demand_features,
        usage.usage_features,
        dashboard.station_overview,
        stock.anomaly_features,
    ):
        assert "Broadcast" not in plan_of(query)


def test_snapshots_are_scanned_once_with_timestamp_predicate_pushdown(plan_of):
    for query in (stock.anomaly_features, stock.live_features):
        (scan,) = [
            line
            for line in plan_of(query).splitlines()
            if "station_status_snapshots" in line
        ]
        assert "GreaterThanOrEqual(ts" in scan


@pytest.mark.parametrize(
    "query, days",
    [(stock.live_features, [0, 1, 7]), (stock.anomaly_features, range(31))],
)
def test_warehouse_prunes_unneeded_snapshot_partitions(warehouse, capsys, query, days):
    insert_rows(warehouse, STATIONS, [station("a")])
    insert_rows(
        warehouse,
        SNAPSHOTS,
        [make_snapshot("a", NOW - days_ago * DAY, 1) for days_ago in range(39)],
    )
    for days_ago in set(range(39)) - set(days):
        # Corrupt the file so the query fails if this partition is read.
        (file,) = Path(warehouse.table(SNAPSHOTS).folder.path).glob(
            f"day={NOW - days_ago * DAY:%F}/*.parquet"
        )
        file.write_bytes(b"not Parquet")
    result = query(warehouse.spark, warehouse.root.path)
    result.explain("formatted")
    assert (
        re.search(r"PartitionFilters: \[.*day#", capsys.readouterr().out)
        and result.collect()
    )


def test_documents_are_parsed_once_and_unused_json_columns_are_pruned(plan_of):
    def precheck_query(spark, folder):
        parsed_df = feeds.parse_polls(read_table(spark, folder, FEED_POLLS))
        return gates.precheck_information(
            parsed_df, read_table(spark, folder, STATIONS)
        )

    for query in (precheck_query, polls.read_station_information):
        plan = plan_of(query, "formatted")
        assert plan.count("from_json") == 1 and "status_json" not in plan


def test_numeric_feed_fields_are_cast_once(plan_of):
    assert (
        plan_of(polls.read_station_status, "formatted").count("as decimal(38,6))") == 3
    )
