"""Current-state queries: the latest state of each station and the model version served by each result table.

A table serves the version of its most recent row, which is not necessarily the highest version. The
flag and prediction functions expect rows already filtered to that version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    isnotnull,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from spokeflow.functions.rules import OVERFLOW
from spokeflow.operators import keyed
from spokeflow.periods import as_utc
from spokeflow.schemas import ANOMALY_FLAGS, PREDICTIONS, STATION_CLUSTERS, TableSpec

# The timestamp column that orders each result table by recency. Flags use the snapshot time, not the run time.
RECENCY_COLUMNS = {
    PREDICTIONS: "generated_at",
    ANOMALY_FLAGS: "ts",
    STATION_CLUSTERS: "computed_at",
}


def get_served_version(results: DataFrame, spec: TableSpec) -> DataFrame:
    """Return a result table's served ``model_version``, or no rows if it is empty. Ties go to the higher version."""
    return (
        results.orderBy(desc(RECENCY_COLUMNS[spec]), desc("model_version"))
        .limit(1)
        .select("model_version")
    )


def filter_served_version(results: DataFrame, spec: TableSpec) -> DataFrame:
    """Filter to the served version using a scalar subquery. Missing rows never fall back to older versions."""
    return results.filter(
        col("model_version") == get_served_version(results, spec).scalar()
    )


def to_version_summaries(results: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert each result row to a single-row summary for :func:`get_latest_version`."""
    return results.select(
        "model_version",
        unix_micros(RECENCY_COLUMNS[spec]).alias("newest"),
        lit(1).alias("rows"),
    )


def get_latest_version(summaries: DataFrame) -> DataFrame:
    """Merge partial summaries and return one row with the served version, its ``newest`` time and its total ``rows``."""
    versions = summaries.groupBy("model_version").agg(
        F.max("newest").alias("newest"), F.sum("rows").alias("rows")
    )
    latest = versions.agg(F.max(struct("newest", "model_version", "rows")).alias("top"))
    return latest.select(
        "top.model_version", "top.newest", zeroifnull("top.rows").alias("rows")
    )


def get_latest_status(snapshots: DataFrame) -> DataFrame:
    """Return the latest snapshot for each station, regardless of its age."""
    return keyed.last_per_key(snapshots, ["station_id"], ["ts"])


def get_latest_flags(flags: DataFrame) -> DataFrame:
    """Return the latest flag for each station, regardless of severity. Ties go to the overflow flag."""
    return keyed.last_per_key(
        flags, ["station_id"], ["ts", col("risk_type") == OVERFLOW]
    )


def get_backtests(predictions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the predictions whose target hour starts at or before ``as_of``."""
    return predictions.filter(col("target_ts") <= lit(as_utc(as_of)))


def get_next_forecasts(predictions: DataFrame, as_of: datetime) -> DataFrame:
    """Return each station's next forecast, defined as the prediction with the latest target time after ``as_of``."""
    live_predictions = predictions.filter(col("target_ts") > lit(as_utc(as_of)))
    return keyed.last_per_key(live_predictions, ["station_id"], ["target_ts"])


def label_predictions(predictions: DataFrame, as_of: datetime) -> DataFrame:
    """Label predictions as ``live`` or ``backtest`` and flag each station's next forecast."""
    next_forecasts = get_next_forecasts(predictions, as_of).select(
        "station_id", "target_ts", lit(True).alias("headline")
    )
    kind = when(col("target_ts") > lit(as_utc(as_of)), "live").otherwise("backtest")
    joined = predictions.join(next_forecasts, ["station_id", "target_ts"], "left")
    return joined.select(
        *PREDICTIONS.columns,
        kind.alias("kind"),
        isnotnull("headline").alias("is_next_forecast"),
    )
