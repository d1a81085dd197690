"""Tests comparing summaries and views of a small synthetic network with hand-calculated results."""

from __future__ import annotations

import math
from datetime import date

import pytest

from spokeflow import schemas
from spokeflow.queries import dashboard, demand, usage
from tests.building import (
    DAY,
    HOUR,
    LONG_AGO,
    MINUTE,
    NOW,
    at,
    make_record,
    make_ride,
    make_snapshot,
    station,
    write_tables,
)
from tests.comparing import assert_rows

MONDAY = at("2025-05-05 08:00")
NEXT_MONDAY = at("2025-05-12 08:00")
SATURDAY_NIGHT = at("2025-05-10 23:50")
SOON, LATER = NOW + 30 * MINUTE, NOW + 90 * MINUTE


def make_trip_row(
    yyyymm, file_name, row_no, ride_id, started_at, start=(None, None), end=(None, None)
):
    station_names = {"start_station_name": start[1], "end_station_name": end[1]}
    return make_ride(
        ride_id,
        start[0],
        end[0],
        started_at,
        yyyymm=yyyymm,
        file_name=file_name,
        row_no=row_no,
        **station_names,
    )


@pytest.fixture(scope="module")
def network(tmp_path_factory):
    """Write the tables for a small station network and return their directory.

    Station a has net flows of 2 and 0 at 08:00 on the two Mondays, and 1 on Saturday at 23:00.
    Station b has a net flow of -1 on both Monday at 08:00 and Sunday at 00:00.
    """
    result_tables = {
        schemas.INGESTED_TRIP_MONTHS: [
            ("202503", 7, LONG_AGO),
            ("202504", 99, LONG_AGO),
        ],
        schemas.PREDICTIONS: [
            ("a", MONDAY, 5.0, "v2", NOW - DAY),
            ("a", NEXT_MONDAY, -4.0, "v2", NOW - DAY),
            ("a", NOW, 1.0, "v2", NOW - DAY),
            ("a", SOON, 2.0, "v2", NOW),
            ("a", LATER, 3.0, "v2", NOW - HOUR),
            ("b", MONDAY, -1.5, "v1", NOW),
            ("b", SOON, 9.0, "v3", NOW - MINUTE),
        ],
        schemas.ANOMALY_FLAGS: [
            ("a", MONDAY, "stockout", 0.1, "v2"),
            ("a", MONDAY, "stockout", 0.2, "v1"),
            ("a", NOW, "stockout", 0.3, "v1"),
            ("a", NOW, "overflow", 0.4, "v1"),
        ],
        schemas.STATION_CLUSTERS: [
            ("a", 0, "commuter hub", "v1", NOW),
            ("b", 1, "leisure / weekend", "v1", NOW),
            ("c", 2, "balanced / mixed", "v1", NOW),
            ("twin", 2, "balanced / mixed", "v2", NOW - DAY),
        ],
        schemas.MODEL_RUNS: [
            ("demand_forecast", NOW, "mae", 1.0, 2.0),
            ("demand_forecast", NOW - DAY, "mae", 1.5, None),
            ("demand_forecast", NOW, "RMSE", 3.0, 4.0),
            ("clustering", NOW, "silhouette_score", 0.6, None),
            ("clustering", NOW, "inertia", 9.0, None),
            ("Clustering", NOW, "silhouette_score", 0.1, None),
        ],
    }
    month_end_row = make_trip_row(
        "202504", "9.csv", 1, "r1", at("2025-04-30 23:55"), ("7", "Later file")
    )
    tables = {
        schemas.STATIONS: [
            station("a", "1.1", name="Quay", lat=1.0, lon=10.0),
            station("b", "1.10", name="quay", lat=2.0, lon=20.0),
            station("c", "3", lon=None),
            station("twin", name="Quay", lat=6.0, lon=60.0),
        ],
        schemas.TRIPS: [
            make_ride("r1", "1.1", "1.10", MONDAY, 10),
            make_ride("r2", "1.1", "unknown", MONDAY + 59 * MINUTE, 0.505),
            make_ride("r3", "1.1", "1.1", NEXT_MONDAY, 0),
            make_ride("r4", "1.1", "1.10", SATURDAY_NIGHT, 19.495),
            make_ride("r5", "3", None, SATURDAY_NIGHT, -5),
        ],
        schemas.SNAPSHOTS: [
            *(
                make_snapshot("a", MONDAY - 20 * MINUTE, 9),
                make_snapshot("a", MONDAY + HOUR, 4),
                make_snapshot("b", MONDAY, 1),
            ),
            *(
                make_snapshot("a", NEXT_MONDAY + hours * HOUR, bikes)
                for hours, bikes in enumerate([5, 6, 8])
            ),
            make_snapshot("stray", LATER, 0),
        ],
        schemas.TRIP_ROWS: [
            *(
                month_end_row,
                month_end_row,
                month_end_row | {"row_no": 2},
                month_end_row | {"row_no": 3, "ride_id": "new"},
            ),
            make_trip_row(
                "202504", "10.csv", 1, None, MONDAY, ("7", None), ("7", "An end")
            ),
            make_trip_row(
                "202504", "10.csv", 2, "new", MONDAY, ("7", "First start"), ("8", None)
            ),
            make_trip_row(
                "202505",
                "1.csv",
                1,
                "R1",
                MONDAY,
                ("7", "Later month"),
                ("7 ", "Padded"),
            ),
        ],
        **{
            spec: [make_record(spec, *row) for row in rows]
            for spec, rows in result_tables.items()
        },
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def test_station_history_interleaves_series_chronologically(spark, network):
    expected = [
        ("actual", MONDAY, 2, None, None),
        ("backtest", MONDAY, 5, "v2", None),
        ("flag", MONDAY, 0.2, "v1", "stockout"),
        ("flag", MONDAY, 0.1, "v2", "stockout"),
        ("actual", at("2025-05-10 23:00"), 1, None, None),
        ("actual", NEXT_MONDAY, 0, None, None),
        ("backtest", NEXT_MONDAY, -4, "v2", None),
        ("backtest", NOW, 1, "v2", None),
        ("flag", NOW, 0.4, "v1", "overflow"),
        ("flag", NOW, 0.3, "v1", "stockout"),
        ("live", SOON, 2, "v2", None),
        ("live", LATER, 3, "v2", None),
    ]
    assert_rows(
        dashboard.station_history(spark, network, "a"),
        [("a", row_no, *row) for row_no, row in enumerate(expected, 1)],
    )
    assert dashboard.station_history(spark, network, "A").isEmpty()


def test_naive_baseline_is_evaluated_on_last_20_percent_of_complete_rows(
    spark, tmp_path
):
    """Hours 168 to 177 have all lag features, so hours 176 and 177 form the test set.

    Their actual ride counts are 4 and 1; the baseline predicts 1 and 5 from the previous week.
    """
    rides_per_hour = dict.fromkeys(range(178), 1) | {9: 5, 176: 4}
    trips = [
        make_ride(f"{hour}-{n}", "1", None, MONDAY + hour * HOUR)
        for hour in rides_per_hour
        for n in range(rides_per_hour[hour])
    ]
    data_dir = write_tables(
        tmp_path, {schemas.STATIONS: [station("a", "1")], schemas.TRIPS: trips}
    )
    assert_rows(demand.naive_baseline(spark, data_dir), [(2, 3.5, math.sqrt(12.5))])
