"""Combine a station's actual flow, forecasts and risk flags into a single timeline."""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from spokeflow.operators import demand, ranking
from spokeflow.periods import as_utc
from spokeflow.plans.versions import read_served_rows
from spokeflow.schemas import ANOMALY_FLAGS, HOURLY_DEMAND, PREDICTIONS
from spokeflow.storage.warehouse import Warehouse


def build_station_timeline(
    warehouse: Warehouse, station_id: str, as_of: datetime
) -> DataFrame:
    """Return a station's hourly actuals, served forecasts and flags from all versions, numbered chronologically.

    A forecast is ``live`` if its target hour starts after ``as_of``, and ``backtest`` otherwise. Data
    files are sorted by station, so Parquet statistics let the scan skip most rows of other stations.
    """
    actuals = demand.to_net_flow_series(warehouse.read(HOURLY_DEMAND))
    forecasts = read_served_rows(warehouse.table(PREDICTIONS))
    forecasts = forecasts.withColumn(
        "series", when(col("target_ts") > as_utc(as_of), "live").otherwise("backtest")
    )
    series = [
        actuals.selectExpr(
            "station_id", "'actual' AS series", "ts", "double(net_flow) AS value"
        ),
        forecasts.selectExpr(
            "station_id",
            "series",
            "target_ts AS ts",
            "predicted_value AS value",
            "model_version",
        ),
        warehouse.read(ANOMALY_FLAGS)
        .withColumnRenamed("severity_score", "value")
        .withColumn("series", lit("flag")),
    ]
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), series)
    station_rows = combined.filter(col("station_id") == station_id)
    timeline = ranking.add_row_number_per_key(
        station_rows,
        ["station_id"],
        ["ts", "series", "model_version", "risk_type"],
        "position",
    )
    return timeline.select(
        "station_id", "position", "series", "ts", "value", "model_version", "risk_type"
    )
