"""Tests for dashboard rules, row numbering and the data integrity audit."""

from __future__ import annotations

from pyspark.sql.functions import col, desc, lit

from spokeflow.functions import rules
from spokeflow.operators import audit, current, ranking, views
from spokeflow.schemas import (
    ANOMALY_FLAGS,
    HOURLY_DEMAND,
    PREDICTIONS,
    SNAPSHOTS,
    STATIONS,
    STATION_CLUSTERS,
)
from spokeflow.session import create_single_row_df
from tests.building import (
    DAY,
    MINUTE,
    NOW,
    make_df,
    make_hourly_row,
    make_record,
    make_snapshot,
    station,
)
from tests.comparing import assert_rows, collect_rows


def make_flags_df(spark, *rows):
    return make_df(
        spark, ANOMALY_FLAGS, [make_record(ANOMALY_FLAGS, *row) for row in rows]
    )


def values(spark, expressions):
    return list(create_single_row_df(spark).select(*expressions).first())


def make_network(spark):
    stations_df = make_df(
        spark,
        STATIONS,
        [station("a"), station("b"), station("c"), station("hidden", lon=None)],
    )
    flag_rows = [
        ("a", "overflow", 0.5),
        ("b", "stockout", 0.5),
        ("hidden", "stockout", 0.9),
    ]
    flags_df = make_flags_df(
        spark,
        *[
            (station_id, NOW, risk_type, severity, "v")
            for station_id, risk_type, severity in flag_rows
        ],
    )
    cluster_rows = [
        make_record(STATION_CLUSTERS, station_id, 0, label, "v", NOW)
        for station_id, label in zip("ab", rules.ARCHETYPES)
    ]
    return (
        stations_df,
        make_df(spark, SNAPSHOTS, []),
        flags_df,
        make_df(spark, STATION_CLUSTERS, cluster_rows),
    )


def test_served_flags_use_model_version_with_latest_snapshot(spark):
    flags_df = make_flags_df(
        spark,
        ("a", NOW - DAY, "stockout", 1.0, "older run"),
        ("a", NOW, "stockout", 0.2, "older run"),
        ("a", NOW, "overflow", 0.1, "older run"),
        ("b", NOW - DAY, "stockout", 0.9, "recent run"),
    )
    served_df = current.filter_served_version(flags_df, ANOMALY_FLAGS)
    assert_rows(
        current.get_latest_flags(served_df), [("a", NOW, "overflow", 0.1, "older run")]
    )


def test_cluster_label_filter_keeps_unclustered_stations(spark):
    assert collect_rows(
        views.build_station_overview(*make_network(spark), labels=[rules.COMMUTER]),
        "station_id",
    ) == [("a",), ("c",)]


def test_rebalancing_priority_filters_risk_types_and_keeps_stations_without_coordinates(
    spark,
):
    ranked_df = views.rank_rebalancing_priority(
        *make_network(spark), risk_types=["stockout"]
    )
    assert collect_rows(ranked_df, "priority", "station_id", "station") == [
        (1, "hidden", None),
        (2, "b", "Dock b"),
    ]


def test_stock_risk_applies_next_hour_forecast_to_latest_snapshot_as_of_now(spark):
    target_ts = NOW + 30 * MINUTE
    forecasts = [
        ("draining", target_ts, 4.5),
        ("filling", target_ts, -3.0),
        ("even", target_ts, 0.0),
        ("silent", target_ts, 9.0),
    ]
    forecasts += [("stale forecast", target_ts - DAY, 9.0), ("closed", target_ts, 9.0)]
    bikes_by_station = {
        "draining": 3,
        "filling": 18,
        "even": 10,
        "stale forecast": 1,
        "closed": 1,
    }
    snapshots = [
        make_snapshot(station_id, NOW - DAY, bikes)
        for station_id, bikes in bikes_by_station.items()
    ] + [make_snapshot("draining", target_ts, 19)]
    ranked_df = views.rank_stock_risk(
        make_df(
            spark,
            STATIONS,
            [station(station_id) for station_id, _, _ in forecasts[:-1]],
        ),
        make_df(spark, SNAPSHOTS, snapshots),
        make_df(
            spark,
            PREDICTIONS,
            [make_record(PREDICTIONS, *forecast, "v", NOW) for forecast in forecasts],
        ),
        NOW,
    )
    expected = [
        (1, "draining", -1.5, "stockout"),
        (2, "filling", -1.0, "overflow"),
        (3, "even", 10.0, "overflow"),
    ]
    assert (
        collect_rows(ranked_df, "priority", "station_id", "headroom", "risk_type")
        == expected
    )


def test_archetype_thresholds_are_exclusive(spark):
    cases = [(1.31, 1.0), (1.31, 0.0), (1.3, 1.0), (0.8, 1.0), (0.79, 1.0)]
    labels = values(
        spark, [rules.archetype(lit(ratio), lit(trips)) for ratio, trips in cases]
    )
    assert labels == ["commuter hub", *["balanced / mixed"] * 3, "leisure / weekend"]


def test_zero_deviation_is_classified_as_overflow(spark):
    assert values(
        spark, [rules.risk_type(lit(deviation)) for deviation in (-0.1, 0.0)]
    ) == ["stockout", "overflow"]


def test_stockout_marker_red_channel_scales_with_clamped_severity(spark):
    colors = values(
        spark,
        [
            rules.marker_color(lit("stockout"), lit(severity))
            for severity in (-1.0, 0.5, 7.0)
        ],
    )
    assert colors == [[80, 30, 30, 200], [167, 30, 30, 200], [255, 30, 30, 200]]


def test_global_row_numbers_are_consecutive_across_sorted_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    scores_df = session.range(5_000).withColumn("score", col("id") % 3)
    expected_ids = sorted(range(5_000), key=lambda row_id: (-(row_id % 3), row_id))
    numbered_df = ranking.add_global_row_number(
        scores_df, [desc("score"), "id"], "place"
    )
    assert collect_rows(numbered_df, "place", "id") == list(enumerate(expected_ids, 1))


def test_audit_counts_distinct_rows_violating_each_constraint(spark):
    stations_df = make_df(
        spark,
        STATIONS,
        [station("a", "1"), station("b", "1", name=None), station("c"), station("d")],
    )
    valid_row = ("a", NOW, "stockout", 0.5, "v")
    flags_df = make_flags_df(
        spark,
        valid_row,
        valid_row,
        ("a", NOW, "stockout", None, "v"),
        ("nowhere", NOW, "Stockout", 0.5, "v"),
    )
    hourly_df = make_df(
        spark, HOURLY_DEMAND, [make_hourly_row("a", NOW, 1) | {"hour": 24}]
    )
    report_df = audit.audit(
        {STATIONS: stations_df, ANOMALY_FLAGS: flags_df, HOURLY_DEMAND: hourly_df},
        stations_df,
    )
    assert_rows(
        report_df.filter("violations > 0"),
        [
            *[("stations", rule, 4, 1) for rule in ("not_null", "unique")],
            *[
                ("anomaly_flags", rule, 3, 1)
                for rule in ("not_null", "unique", "foreign_key", "check")
            ],
            ("hourly_station_demand", "check", 1, 1),
        ],
    )
