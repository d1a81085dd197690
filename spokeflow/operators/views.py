"""Views for the operations dashboard. Every view covers all stations; filter it to show one.

``flags``, ``clusters`` and ``predictions`` hold the rows of the served model version, unless noted otherwise.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from spokeflow.functions import rules
from spokeflow.operators import current, ranking
from spokeflow.periods import as_utc, next_full_hour
from spokeflow.schemas import CLUSTERING_MODEL, FORECAST_MODEL, SILHOUETTE_METRIC

# Fallback map centre (latitude, longitude) when no stations are shown.
DEFAULT_MAP_CENTER = (40.73, -73.99)

STOCK_COLUMNS = ("num_bikes_available", "num_docks_available")


def filter_mapped_stations(stations: DataFrame) -> DataFrame:
    """Return the stations that have both coordinates, which excludes placeholders."""
    with_coordinates = stations.filter(col("lat").isNotNull() & col("lon").isNotNull())
    return with_coordinates.select("station_id", "name", "lat", "lon", "capacity")


def build_station_overview(
    stations: DataFrame,
    snapshots: DataFrame,
    flags: DataFrame,
    clusters: DataFrame,
    labels: Collection[str] | None = None,
) -> DataFrame:
    """Return every mapped station with its latest status, flag, cluster label and marker colour.

    If ``labels`` is given, keep only stations with one of those cluster labels or with no label.
    """
    risks = current.get_latest_flags(flags).select(
        "station_id", "risk_type", "severity_score"
    )
    with_status = filter_mapped_stations(stations).join(
        current.get_latest_status(snapshots), "station_id", "left"
    )
    overview = _with_label(with_status.join(risks, "station_id", "left"), clusters)
    if labels is not None:
        overview = overview.filter(
            col("cluster_label").isin(list(labels)) | col("cluster_label").isNull()
        )
    return overview.withColumn(
        "color", rules.marker_color(col("risk_type"), col("severity_score"))
    )


def rank_rebalancing_priority(
    stations: DataFrame,
    snapshots: DataFrame,
    flags: DataFrame,
    clusters: DataFrame,
    risk_types: Collection[str] = rules.RISK_TYPES,
) -> DataFrame:
    """Rank the stations whose latest flag is in ``risk_types`` by descending severity."""
    flagged = current.get_latest_flags(flags).filter(
        col("risk_type").isin(list(risk_types))
    )
    stock = current.get_latest_status(snapshots).select("station_id", *STOCK_COLUMNS)
    enriched = flagged.join(
        filter_mapped_stations(stations), "station_id", "left"
    ).join(stock, "station_id", "left")
    candidates = _with_label(enriched, clusters).select(
        "station_id",
        col("name").alias("station"),
        "risk_type",
        "severity_score",
        *STOCK_COLUMNS,
        "capacity",
        "cluster_label",
        col("ts").alias("flagged_at"),
    )
    return ranking.add_global_row_number(
        candidates, [desc("severity_score"), "station_id"], "priority"
    )


def rank_stock_risk(
    stations: DataFrame, snapshots: DataFrame, predictions: DataFrame, as_of: datetime
) -> DataFrame:
    """Rank the stations with a next-hour forecast and a snapshot at or before ``as_of`` by ascending headroom.

    A positive forecast removes bikes and frees docks. ``headroom`` is the minimum of projected bikes
    and projected docks; a negative value is a shortfall.
    """
    forecasts = predictions.filter(col("target_ts") == next_full_hour(as_of))
    stock = current.get_latest_status(snapshots.filter(col("ts") <= as_utc(as_of)))
    bikes = col(STOCK_COLUMNS[0]) - col("predicted_value")
    docks = col(STOCK_COLUMNS[1]) + col("predicted_value")
    enriched = forecasts.join(stations, "station_id").join(stock, "station_id")
    projected = enriched.select(
        "station_id",
        "name",
        "target_ts",
        col("ts").alias("reported_at"),
        *STOCK_COLUMNS,
        "predicted_value",
        bikes.alias("projected_bikes"),
        docks.alias("projected_docks"),
        least(bikes, docks).alias("headroom"),
        when(bikes < docks, rules.STOCKOUT)
        .otherwise(rules.OVERFLOW)
        .alias("risk_type"),
    )
    return ranking.add_global_row_number(
        projected, ["headroom", "station_id"], "priority"
    )


def build_station_detail(
    stations: DataFrame,
    snapshots: DataFrame,
    clusters: DataFrame,
    predictions: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Build one detail row per station name. Duplicate names resolve to the smallest station id."""
    unique_stations = (
        filter_mapped_stations(stations)
        .groupBy("name")
        .agg(F.min("station_id").alias("station_id"))
    )
    stock = current.get_latest_status(snapshots).select(
        "station_id", *STOCK_COLUMNS, col("ts").alias("last_reported")
    )
    forecasts = current.get_next_forecasts(predictions, as_of).withColumnRenamed(
        "target_ts", "forecast_target_ts"
    )
    enriched = _with_label(
        unique_stations.join(stock, "station_id", "left"), clusters
    ).join(forecasts, "station_id", "left")
    return enriched.select(
        "name",
        "station_id",
        *STOCK_COLUMNS,
        "last_reported",
        "cluster_label",
        "forecast_target_ts",
        "predicted_value",
        "generated_at",
    )


def build_anomaly_history(flags: DataFrame) -> DataFrame:
    """Return each station's flags from all model versions, numbered chronologically."""
    numbered = ranking.add_row_number_per_key(
        flags, ["station_id"], ["ts", "model_version", "risk_type"], "position"
    )
    return numbered.select(
        "station_id", "position", "ts", "risk_type", "severity_score", "model_version"
    )


def build_model_run_history(runs: DataFrame) -> DataFrame:
    """Return the forecast errors and silhouette scores of all runs, numbered chronologically per metric."""
    model = col("model_name")
    metric = col("metric_name")
    chart_metrics = runs.filter(
        (model == FORECAST_MODEL)
        | ((model == CLUSTERING_MODEL) & (metric == SILHOUETTE_METRIC))
    )
    numbered = ranking.add_row_number_per_key(
        chart_metrics, ["model_name", "metric_name"], ["run_ts"], "run_no"
    )
    return numbered.select(
        "model_name",
        "metric_name",
        "run_ts",
        "run_no",
        "metric_value",
        "baseline_metric_value",
    )


def build_cluster_usage_profile(
    usage_summary: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Return the cluster label and usage summary of each clustered station."""
    labels = clusters.select("station_id", "cluster_label")
    return labels.join(usage_summary, "station_id")


def compute_network_kpis(stations: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return one row with the mapped station count and the latest snapshot timestamp."""
    station_count = filter_mapped_stations(stations).agg(
        count("*").alias("stations_tracked")
    )
    return station_count.withColumn(
        "latest_snapshot_ts", snapshots.agg(F.max("ts")).scalar()
    )


def compute_network_centroid(
    stations: DataFrame, clusters: DataFrame, labels: Sequence[str] = rules.ARCHETYPES
) -> DataFrame:
    """Compute the count and centroid of the stations shown for each label, including unlabelled stations."""
    label_aggs = []
    for label in labels:
        is_shown = coalesce(col("cluster_label") == label, lit(True))
        centroid_cols = [
            coalesce(avg(when(is_shown, col(axis))), lit(default)).alias(
                f"center_{axis}"
            )
            for axis, default in zip(("lat", "lon"), DEFAULT_MAP_CENTER)
        ]
        label_aggs.append(
            struct(
                lit(label).alias("chosen_label"),
                count_if(is_shown).alias("stations_shown"),
                *centroid_cols,
            )
        )
    labelled = _with_label(filter_mapped_stations(stations), clusters)
    return labelled.agg(array(*label_aggs).alias("choices")).select(inline("choices"))


def get_facet_values(
    stations: DataFrame, clusters: DataFrame, flags: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the distinct values of the dashboard's three filters, with their sort positions."""
    sources = {
        "cluster_label": clusters.join(
            filter_mapped_stations(stations), "station_id", "left_semi"
        ),
        "risk_type": current.get_latest_flags(flags),
        "metric_name": runs.filter(col("model_name") == FORECAST_MODEL),
    }
    facet_dfs = [
        df.select(lit(facet).alias("facet"), col(facet).alias("value"))
        for facet, df in sources.items()
    ]
    position = row_number().over(Window.partitionBy("facet").orderBy("value"))
    return (
        reduce(DataFrame.unionByName, facet_dfs)
        .distinct()
        .withColumn("position", position)
    )


def _with_label(df: DataFrame, clusters: DataFrame) -> DataFrame:
    return df.join(clusters.select("station_id", "cluster_label"), "station_id", "left")
