"""Data freshness and row count checks that run before training."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from spokeflow.operators import demand_features, snapshot_features, usage
from spokeflow.periods import as_utc, format_version
from spokeflow.storage.scratch import stage

MAX_SNAPSHOT_AGE = timedelta(minutes=60)


def check_readiness(
    snapshots: DataFrame, trips: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row with the model version if a recent snapshot and a trip exist, or else the failure reason."""
    recent_snapshots = snapshots.filter(
        col("ts") >= lit(as_utc(as_of) - MAX_SNAPSHOT_AGE)
    )
    trip_count = trips.agg(count("*")).scalar()
    counts = recent_snapshots.agg(count("*").alias("recent_snapshots")).withColumn(
        "trip_count", trip_count
    )
    reason = when(col("recent_snapshots") == 0, "no recent snapshots").when(
        col("trip_count") == 0, "no trips"
    )
    return counts.withColumns(
        {
            "ready": reason.isNull(),
            "reason": reason,
            "model_version": when(reason.isNull(), format_version(as_of)),
        }
    )


def check_input_counts(
    demand: DataFrame, snapshots: DataFrame, stations: DataFrame, min_stations: int
) -> DataFrame:
    """Check the usable row counts of the three models' feature tables against the required minimums."""
    demand_rows = stage(
        demand.select(
            "ts", _all_not_null(demand_features.FEATURE_COLUMNS).alias("complete")
        )
    )
    cutoff = demand_features.compute_split_cutoff(
        demand_rows.filter("complete")
    ).scalar()
    demand_rows = demand_rows.withColumn("early", col("ts") < cutoff)
    demand_checks = {
        "demand_history": lit(True),
        "demand_complete": col("complete"),
        "demand_train": col("complete") & col("early"),
        "demand_test": col("complete") & ~col("early"),
    }
    snapshot_checks = {
        "snapshot_history": lit(True),
        "snapshot_complete": _all_not_null(snapshot_features.INPUTS),
    }
    results = [
        _count(demand_rows, demand_checks, 1),
        _count(snapshots, snapshot_checks, 1),
        _count(
            stations, {"usage_complete": _all_not_null(usage.MEASURES)}, min_stations
        ),
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", col("found") >= col("required")
    )


def _all_not_null(columns: tuple[str, ...]) -> Column:
    return reduce(and_, [col(name).isNotNull() for name in columns])


def _count(df: DataFrame, checks: Mapping[str, Column], min_rows: int) -> DataFrame:
    counts = df.agg(
        *[count_if(condition).alias(name) for name, condition in checks.items()]
    )
    return counts.unpivot([], list(checks), "guard", "found").withColumn(
        "required", lit(min_rows).cast("long")
    )
