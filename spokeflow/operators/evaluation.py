"""Error metrics that compare forecasts and estimates with the actual net flow.

An hour without rides has no hourly row. It is excluded from every comparison rather than treated as 0.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, sqrt, struct

from spokeflow.functions import clock
from spokeflow.operators import current, readings
from spokeflow.operators.demand import to_net_flow_series
from spokeflow.operators.demand_features import BASELINE, TARGET

STATION_HOUR_KEY = ["station_id", "target_ts"]


def mae(forecast: str) -> Column:
    """Return an aggregate expression for the mean absolute error of a forecast column."""
    return avg(F.abs(_error(forecast)))


def rmse(forecast: str) -> Column:
    """Return an aggregate expression for the root mean squared error of a forecast column."""
    return sqrt(avg(_error(forecast) * _error(forecast)))


ERROR_METRICS = {"mae": mae, "rmse": rmse}


def compute_baseline_errors(test_rows: DataFrame) -> DataFrame:
    """Return one row with the pooled errors of the weekly seasonal naive baseline, which a trained model must beat."""
    return test_rows.agg(
        count("*").alias("test_rows"), *_error_metric_columns(BASELINE)
    )


def compute_backtest_metrics(backtest: DataFrame) -> DataFrame:
    """Return one row per error metric, with the model and baseline values computed on the same rows."""
    metrics = [
        struct(
            lit(name).alias("metric_name"),
            metric("predicted_value").alias("metric_value"),
            metric("baseline_value").alias("baseline_metric_value"),
        )
        for name, metric in ERROR_METRICS.items()
    ]
    return backtest.agg(array(*metrics).alias("metrics")).select(inline("metrics"))


def join_actuals(
    predictions: DataFrame, hourly: DataFrame, as_of: datetime
) -> DataFrame:
    """Join one model version's past predictions to the actual net flow, which is null for unmatched hours."""
    joined = current.get_backtests(predictions, as_of).join(
        _get_actuals(hourly), STATION_HOUR_KEY, "left"
    )
    return joined.select(*STATION_HOUR_KEY, "model_version", "predicted_value", TARGET)


def compute_errors_by_version(predictions: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute the pooled errors for each stored model version."""
    return (
        predictions.join(_get_actuals(hourly), STATION_HOUR_KEY, "left")
        .groupBy("model_version")
        .agg(
            count("*").alias("predictions"),
            count(TARGET).alias("scored"),
            *_error_metric_columns("predicted_value"),
        )
    )


def compute_errors_by_station(predictions: DataFrame, hourly: DataFrame) -> DataFrame:
    """Compute the per-station MAE of one model version and of the seasonal naive baseline (same hour last week)."""
    week = clock.HOURS_PER_WEEK
    last_week_window = (
        Window.partitionBy("station_id")
        .orderBy(clock.epoch_hour("target_ts"))
        .rangeBetween(-week, -week)
    )
    actuals = _get_actuals(hourly).withColumn(
        "last_week", F.max(TARGET).over(last_week_window)
    )
    return (
        predictions.join(actuals.filter(col("last_week").isNotNull()), STATION_HOUR_KEY)
        .groupBy("station_id")
        .agg(
            count("*").alias("scored"),
            mae("predicted_value").alias("model_mae"),
            mae("last_week").alias("baseline_mae"),
        )
    )


def compute_proxy_errors(snapshots: DataFrame, hourly: DataFrame) -> DataFrame:
    """Measure training-serving skew per station: snapshot-derived flow (serving) versus ride-derived flow (training)."""
    proxies = (
        readings.compute_flow_proxy(snapshots)
        .dropna(subset=["flow_proxy"])
        .withColumnRenamed("hour_ts", "target_ts")
    )
    return (
        proxies.join(_get_actuals(hourly), STATION_HOUR_KEY)
        .groupBy("station_id")
        .agg(
            count("*").alias("paired_hours"),
            avg(_error("flow_proxy")).alias("mean_gap"),
            mae("flow_proxy").alias("mean_abs_gap"),
        )
    )


def _get_actuals(hourly: DataFrame) -> DataFrame:
    return to_net_flow_series(hourly).withColumnRenamed("ts", "target_ts")


def _error(forecast: str) -> Column:
    return col(forecast).cast("double") - col(TARGET)


def _error_metric_columns(forecast: str) -> list[Column]:
    return [metric(forecast).alias(name) for name, metric in ERROR_METRICS.items()]
