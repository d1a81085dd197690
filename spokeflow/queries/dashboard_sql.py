"""DuckDB reference SQL for the dashboard queries."""

from spokeflow.queries import DEFAULT_STATION
from spokeflow.queries.demand_sql import AS_OF, HOURLY
from spokeflow.queries.usage_sql import SERVED_CLUSTERS, USAGE

MAPPED_STATIONS = "SELECT station_id, name, lat, lon, capacity FROM stations WHERE lat IS NOT NULL AND lon IS NOT NULL"

LATEST_STATUS = """
SELECT * FROM station_status_snapshots QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) = 1
"""

LATEST_FLAGS = """
SELECT * FROM anomaly_flags
WHERE model_version = (SELECT model_version FROM anomaly_flags ORDER BY ts DESC, model_version DESC LIMIT 1)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC, risk_type = 'overflow' DESC) = 1
"""

LATEST_CLUSTERS = f"WITH {SERVED_CLUSTERS} SELECT * FROM served_clusters"

SERVED_PREDICTIONS = """
served_predictions AS (
    SELECT * FROM model_predictions
    WHERE model_version = (
        SELECT model_version FROM model_predictions ORDER BY generated_at DESC, model_version DESC LIMIT 1
    )
)"""

LATEST_PREDICTIONS = f"""
WITH {SERVED_PREDICTIONS}
SELECT *, if(target_ts > {AS_OF}, 'live', 'backtest') AS kind,
    target_ts > {AS_OF} AND target_ts = max(target_ts) OVER (PARTITION BY station_id) AS is_next_forecast
FROM served_predictions
"""

NEXT_HOUR_FORECAST = f"SELECT * EXCLUDE (kind, is_next_forecast) FROM ({LATEST_PREDICTIONS}) WHERE is_next_forecast"

STATION_HISTORY = f"""
WITH {HOURLY},
items AS (
    SELECT station_id, 'actual' AS series, ts, net_flow::DOUBLE AS value, NULL AS model_version, NULL AS risk_type
    FROM hourly
    UNION ALL SELECT station_id, kind, target_ts, predicted_value, model_version, NULL FROM ({LATEST_PREDICTIONS})
    UNION ALL SELECT station_id, 'flag', ts, severity_score, model_version, risk_type FROM anomaly_flags
)
SELECT station_id, row_number() OVER (ORDER BY ts, series, model_version, risk_type) AS "position",
    * EXCLUDE (station_id)
FROM items WHERE station_id = '{DEFAULT_STATION}'
"""

RESULT_TIMES = {
    "model_predictions": "generated_at",
    "anomaly_flags": "ts",
    "station_clusters": "computed_at",
}

LATEST_MODEL_VERSIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, max(model_version) AS model_version, max({ts_column}) AS latest_ts,
        count(*) AS version_rows
    FROM {table}
    WHERE model_version = (SELECT model_version FROM {table} ORDER BY {ts_column} DESC, model_version DESC LIMIT 1)"""
    for table, ts_column in RESULT_TIMES.items()
)

STATION_OVERVIEW = f"""
WITH {SERVED_CLUSTERS}
SELECT m.*, s.ts, num_bikes_available, num_docks_available, is_renting, is_returning,
    risk_type, severity_score, cluster_label, CASE
        WHEN risk_type IS NULL THEN [100, 149, 237, 160]
        WHEN risk_type = 'stockout' THEN [floor(80 + 175 * greatest(0, least(1, severity_score)))::INTEGER, 30, 30, 200]
        ELSE [230, 140, 20, 200]
    END AS color
FROM ({MAPPED_STATIONS}) m
LEFT JOIN ({LATEST_STATUS}) s USING (station_id)
LEFT JOIN ({LATEST_FLAGS}) f USING (station_id)
LEFT JOIN served_clusters USING (station_id)
"""

REBALANCING_PRIORITY = f"""
WITH {SERVED_CLUSTERS}
SELECT row_number() OVER (ORDER BY severity_score DESC, station_id) AS priority, station_id, name AS station,
    risk_type, severity_score, num_bikes_available, num_docks_available, capacity, cluster_label, f.ts AS flagged_at
FROM ({LATEST_FLAGS}) f
LEFT JOIN ({MAPPED_STATIONS}) m USING (station_id)
LEFT JOIN ({LATEST_STATUS}) s USING (station_id)
LEFT JOIN served_clusters USING (station_id)
WHERE risk_type IN ('stockout', 'overflow')
"""

STATION_DETAIL = f"""
WITH {SERVED_CLUSTERS}
SELECT name, station_id, num_bikes_available, num_docks_available, ts AS last_reported, cluster_label,
    target_ts AS forecast_target_ts, predicted_value, generated_at
FROM (SELECT name, min(station_id) AS station_id FROM ({MAPPED_STATIONS}) GROUP BY name)
LEFT JOIN ({LATEST_STATUS}) s USING (station_id)
LEFT JOIN served_clusters USING (station_id)
LEFT JOIN ({NEXT_HOUR_FORECAST}) p USING (station_id)
"""

ANOMALY_HISTORY = """
SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY ts, model_version, risk_type) AS "position",
    ts, risk_type, severity_score, model_version
FROM anomaly_flags
"""

MODEL_RUN_HISTORY = """
SELECT model_name, metric_name, run_ts,
    row_number() OVER (PARTITION BY model_name, metric_name ORDER BY run_ts) AS run_no,
    metric_value, baseline_metric_value
FROM model_runs WHERE model_name = 'demand_forecast' OR (model_name = 'clustering' AND metric_name = 'silhouette_score')
"""

CLUSTER_USAGE_PROFILE = f"""
WITH {HOURLY}, {USAGE}, {SERVED_CLUSTERS}
SELECT station_id, cluster_label, summaries.* EXCLUDE (station_id)
FROM summaries JOIN served_clusters USING (station_id)
"""

NETWORK_KPIS = f"""
SELECT (SELECT count(*) FROM ({MAPPED_STATIONS})) AS stations_tracked,
    (SELECT max(ts) FROM station_status_snapshots) AS latest_snapshot_ts
"""

NETWORK_CENTROID = f"""
WITH {SERVED_CLUSTERS}, labelled AS (SELECT * FROM ({MAPPED_STATIONS}) LEFT JOIN served_clusters USING (station_id))
SELECT chosen_label, count(station_id) AS stations_shown,
    coalesce(avg(lat), 40.73) AS center_lat, coalesce(avg(lon), -73.99) AS center_lon
FROM (VALUES ('commuter hub'), ('leisure / weekend'), ('balanced / mixed')) AS choices(chosen_label)
LEFT JOIN labelled ON cluster_label = chosen_label OR cluster_label IS NULL
GROUP BY chosen_label
"""

FACET_VALUES = f"""
WITH {SERVED_CLUSTERS}
SELECT facet, "value", (row_number() OVER (PARTITION BY facet ORDER BY "value"))::INTEGER AS "position"
FROM (
    SELECT 'cluster_label' AS facet, cluster_label AS "value"
    FROM served_clusters JOIN ({MAPPED_STATIONS}) USING (station_id)
    UNION SELECT 'risk_type', risk_type FROM ({LATEST_FLAGS})
    UNION SELECT 'metric_name', metric_name FROM model_runs WHERE model_name = 'demand_forecast'
)
"""

PREDICTED_VS_ACTUAL = f"""
WITH {HOURLY}, {SERVED_PREDICTIONS}
SELECT p.station_id, target_ts, model_version, predicted_value, net_flow
FROM served_predictions p LEFT JOIN hourly h ON h.station_id = p.station_id AND h.ts = p.target_ts
WHERE target_ts <= {AS_OF}
"""

FORECAST_ERRORS = f"""
WITH {HOURLY}
SELECT model_version, count(*) AS predictions, count(net_flow) AS scored,
    avg(abs(predicted_value - net_flow)) AS mae, sqrt(avg(pow(predicted_value - net_flow, 2))) AS rmse
FROM model_predictions p LEFT JOIN hourly h ON h.station_id = p.station_id AND h.ts = p.target_ts
GROUP BY model_version
"""

STATION_FORECAST_ERRORS = f"""
WITH {HOURLY}, {SERVED_PREDICTIONS}
SELECT p.station_id, count(*) AS scored,
    avg(abs(predicted_value - h.net_flow)) AS model_mae, avg(abs(w.net_flow - h.net_flow)) AS baseline_mae
FROM served_predictions p
JOIN hourly h ON h.station_id = p.station_id AND h.ts = p.target_ts
JOIN hourly w ON w.station_id = p.station_id AND w.ts = p.target_ts - INTERVAL 168 HOUR
GROUP BY p.station_id
"""

NEXT_HOUR_STOCK_RISK = f"""
WITH {SERVED_PREDICTIONS},
stock AS (
    SELECT * FROM station_status_snapshots WHERE ts <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY ts DESC) = 1
),
projected AS (
    SELECT station_id, name, target_ts, ts AS reported_at, num_bikes_available, num_docks_available, predicted_value,
        num_bikes_available - predicted_value AS projected_bikes,
        num_docks_available + predicted_value AS projected_docks,
        least(projected_bikes, projected_docks) AS headroom,
        if(projected_bikes < projected_docks, 'stockout', 'overflow') AS risk_type
    FROM stations JOIN served_predictions USING (station_id) JOIN stock USING (station_id)
    WHERE target_ts = date_trunc('hour', {AS_OF}) + INTERVAL 1 HOUR
)
SELECT row_number() OVER (ORDER BY headroom, station_id) AS priority, * FROM projected
"""
