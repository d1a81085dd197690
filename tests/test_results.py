"""Tests for upserting model results: rows with matching keys are replaced and all others are preserved."""

from __future__ import annotations

from functools import partial

from spokeflow.plans import results
from spokeflow.schemas import ANOMALY_FLAGS, MODEL_RUNS, PREDICTIONS, STATION_CLUSTERS
from tests.building import HOUR, LONG_AGO, NOW, insert_rows, make_df, make_record
from tests.comparing import assert_rows


def assert_merged(warehouse, spec, store_fn, replaced_row, unchanged_rows, batch):
    insert_rows(
        warehouse,
        spec,
        [make_record(spec, *row) for row in [replaced_row, *unchanged_rows]],
    )
    batch_df = make_df(
        warehouse.spark, spec, [make_record(spec, *row) for row in batch]
    )
    store_fn(warehouse, batch_df.drop("generated_at", "computed_at"))
    assert_rows(warehouse.read(spec), unchanged_rows + batch)


def test_upserts_predictions(warehouse):
    unchanged_rows = [
        ("a", NOW + HOUR, 2.0, "v1", LONG_AGO),
        ("a", NOW, 3.0, "v2", LONG_AGO),
    ]
    batch = [("a", NOW, 8.0, "v1", NOW), ("b", NOW, 9.0, "v1", NOW)]
    old_row = ("a", NOW, 1.0, "v1", LONG_AGO)
    assert_merged(
        warehouse,
        PREDICTIONS,
        partial(results.store_predictions, as_of=NOW),
        old_row,
        unchanged_rows,
        batch,
    )


def test_upserts_anomaly_flags(warehouse):
    unchanged_rows = [
        ("a", NOW, "overflow", 0.2, "v1"),
        ("a", NOW, "stockout", 0.3, "v2"),
    ]
    old_row = ("a", NOW, "stockout", 0.1, "v1")
    new_row = ("a", NOW, "stockout", 0.9, "v1")
    assert_merged(
        warehouse,
        ANOMALY_FLAGS,
        results.store_flags,
        old_row,
        unchanged_rows,
        [new_row],
    )


def test_upserts_clusters(warehouse):
    unchanged_rows = [("b", 0, "old", "v1", LONG_AGO), ("a", 0, "old", "v2", LONG_AGO)]
    old_row = ("a", 0, "old", "v1", LONG_AGO)
    new_row = ("a", 3, "new", "v1", NOW)
    assert_merged(
        warehouse,
        STATION_CLUSTERS,
        partial(results.store_clusters, as_of=NOW),
        old_row,
        unchanged_rows,
        [new_row],
    )


def test_upserts_metrics_and_overwrites_baseline_with_null(warehouse):
    unchanged_rows = [
        ("model", NOW, "rmse", 3.0, 4.0),
        ("model", LONG_AGO, "mae", 5.0, 6.0),
    ]
    old_row = ("model", NOW, "mae", 1.0, 2.0)
    new_row = ("model", NOW, "mae", 0.5, None)
    assert_merged(
        warehouse, MODEL_RUNS, results.store_metrics, old_row, unchanged_rows, [new_row]
    )
