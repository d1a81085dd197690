"""Data integrity checks. Parquet enforces no constraints, so violations are counted before data is trusted."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)

from spokeflow import schemas
from spokeflow.functions.rules import RISK_TYPES
from spokeflow.operators.deliveries import REQUIRED_FIELDS
from spokeflow.schemas import TableSpec
from spokeflow.session import run_concurrently


@dataclass(frozen=True)
class IntegrityRules:
    """Integrity constraints for one table. Nulls never violate ``unique`` or ``foreign_keys``."""

    required: tuple[str, ...]
    unique: tuple[str, ...]
    foreign_keys: tuple[str, ...] = ()
    station_column: str = "station_id"
    check: str | None = None


def _build_station_keyed_rules(
    spec: TableSpec, check: str | None = None
) -> IntegrityRules:
    return IntegrityRules(
        tuple(spec.columns), spec.key, foreign_keys=("station_id",), check=check
    )


RIDE_RULES = IntegrityRules(
    REQUIRED_FIELDS,
    ("ride_id",),
    ("start_station_id", "end_station_id"),
    station_column="short_name",
)

RULES: Mapping[TableSpec, IntegrityRules] = {
    schemas.STATIONS: IntegrityRules(("station_id", "name"), ("short_name",)),
    schemas.TRIPS: RIDE_RULES,
    schemas.TRIP_ROWS: RIDE_RULES,
    schemas.SNAPSHOTS: _build_station_keyed_rules(schemas.SNAPSHOTS),
    schemas.HOURLY_DEMAND: _build_station_keyed_rules(
        schemas.HOURLY_DEMAND, "hour BETWEEN 0 AND 23"
    ),
    schemas.PREDICTIONS: _build_station_keyed_rules(schemas.PREDICTIONS),
    schemas.ANOMALY_FLAGS: _build_station_keyed_rules(
        schemas.ANOMALY_FLAGS, f"risk_type IN {RISK_TYPES}"
    ),
    schemas.STATION_CLUSTERS: _build_station_keyed_rules(schemas.STATION_CLUSTERS),
    schemas.INGESTED_TRIP_MONTHS: IntegrityRules(
        tuple(schemas.INGESTED_TRIP_MONTHS.columns), schemas.INGESTED_TRIP_MONTHS.key
    ),
    schemas.MODEL_RUNS: IntegrityRules(
        (*schemas.MODEL_RUNS.key, "metric_value"), schemas.MODEL_RUNS.key
    ),
}


def audit(tables: Mapping[TableSpec, DataFrame], stations: DataFrame) -> DataFrame:
    """Return the distinct row count and the violation count for each table and rule."""
    checks = [
        partial(_audit_table, spec, rows, stations) for spec, rows in tables.items()
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(stations.sparkSession, checks)
    )


def _audit_table(spec: TableSpec, rows: DataFrame, stations: DataFrame) -> DataFrame:
    """Count one table's violations. Rows are pre-aggregated by station so that busy stations cannot skew the joins."""
    rules = RULES[spec]
    distinct_rows, duplicate_key_count = _deduplicate_rows(rows, rules.unique)
    violation_conditions = {"not_null": reduce(or_, map(isnull, rules.required))}
    if rules.check:
        violation_conditions["check"] = ~expr(rules.check)
    counts = distinct_rows.groupBy(*rules.foreign_keys).agg(
        count("*").alias("checked_rows"),
        *[
            count_if(condition).alias(rule)
            for rule, condition in violation_conditions.items()
        ],
    )
    if rules.foreign_keys:
        counts = _count_foreign_key_violations(counts, rules, stations)
    totals = counts.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in counts.columns]
    )
    report = totals.withColumn("unique", duplicate_key_count).unpivot(
        "checked_rows", None, "rule", "violations"
    )
    return report.select(
        lit(spec.name).alias("table_name"), "rule", "checked_rows", "violations"
    )


def _deduplicate_rows(
    rows: DataFrame, key: tuple[str, ...]
) -> tuple[DataFrame, Column]:
    """Return the distinct rows and the number of them that repeat a key, excluding the first row per key.

    A valid table has no duplicate keys, so the key columns are checked first to avoid shuffling full rows.
    """
    if rows.groupBy(*key).count().filter(col("count") > 1).isEmpty():
        return rows, lit(0)
    distinct_rows = rows.distinct()
    has_key = reduce(and_, map(isnotnull, key))
    return (
        distinct_rows,
        distinct_rows.agg(count_if(has_key) - count_distinct(*key)).scalar(),
    )


def _count_foreign_key_violations(
    counts: DataFrame, rules: IntegrityRules, stations: DataFrame
) -> DataFrame:
    """Replace the foreign key columns with the number of rows in which any of them references an unknown station."""
    station_keys = stations.select(rules.station_column).distinct()
    count_columns = [name for name in counts.columns if name not in rules.foreign_keys]
    for name in rules.foreign_keys:
        counts = counts.join(
            station_keys.toDF(name).withColumn(f"{name}_known", lit(True)), name, "left"
        )
    is_orphan = reduce(
        or_, [isnotnull(name) & isnull(f"{name}_known") for name in rules.foreign_keys]
    )
    return counts.select(
        *count_columns, when(is_orphan, col("checked_rows")).alias("foreign_key")
    )
