"""Tests that sketch-based approximations stay within their documented error bounds."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import timestamp_seconds

from spokeflow.operators import demand_features
from spokeflow.queries import usage
from spokeflow.schemas import STATIONS, TRIP_ROWS, TRIPS
from tests.building import at, make_ride, station, write_tables
from tests.comparing import assert_rows, collect_rows

APRIL = at("2025-04-30 23:59")
MAY = at("2025-05-01")
SECONDS = np.ceil(np.random.default_rng(0).lognormal(7, 1, 60_000))


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    trips = [
        make_ride(f"r{i}", "busy", None, MAY, seconds / 60)
        for i, seconds in enumerate(SECONDS)
    ]
    trips += [
        make_ride("", "quiet", None, APRIL, 5),
        make_ride("instant", "quiet", None, APRIL, 0),
    ]
    incoming_rows = [make_ride(f"r{i}", None, None, MAY) for i in range(50_000, 70_000)]
    incoming_rows += [make_ride(None, None, None, MAY)]
    stations = [station("a", "busy"), station("b", "quiet"), station("c")]
    rows_by_table = {TRIPS: trips, TRIP_ROWS: incoming_rows * 2, STATIONS: stations}
    return write_tables(tmp_path_factory.mktemp("estimates"), rows_by_table)


def test_approx_duration_quantiles_are_observed_values_within_rank_error_bound(
    spark, tables
):
    busy, quiet = collect_rows(usage.approx_duration_quantiles(spark, tables))
    assert quiet == ("b", 1, 5.0, 5.0, 5.0) and busy[:2] == ("a", len(SECONDS))
    for quantile, minutes in zip((0.5, 0.9, 0.99), busy[2:]):
        assert minutes in SECONDS / 60
        assert (
            np.mean(SECONDS / 60 < minutes) <= quantile + 0.005
            and np.mean(SECONDS / 60 <= minutes) >= quantile - 0.005
        )


def test_approx_split_cutoff_is_null_for_empty_input(spark):
    empty_df = spark.range(0).select(timestamp_seconds("id").alias("ts"))
    assert_rows(demand_features.approx_split(empty_df), [(0, None, 0, 0)])
