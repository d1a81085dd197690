"""DuckDB SQL equivalents of the stock queries."""

from spokeflow.queries.demand_sql import AS_OF, HOURLY

NEAREST_SNAPSHOT = """
SELECT station_id, probe_ts, ts AS snapshot_ts, num_bikes_available
FROM (
    SELECT *, timezone('UTC', date_trunc('hour', timezone('UTC', ts)) + to_hours(unnest([0, 1]))) AS probe_ts
    FROM station_status_snapshots
)
WHERE ts BETWEEN probe_ts - INTERVAL 20 MINUTE AND probe_ts + INTERVAL 20 MINUTE
QUALIFY row_number() OVER (PARTITION BY station_id, probe_ts ORDER BY abs(epoch_us(ts) - epoch_us(probe_ts)), ts) = 1
"""

FLOW_PROXY = f"""
WITH readings AS ({NEAREST_SNAPSHOT})
SELECT station_id, hour_ts, start_bikes, end_bikes, start_bikes::BIGINT - end_bikes AS flow_proxy
FROM (SELECT station_id, probe_ts AS hour_ts, num_bikes_available AS start_bikes FROM readings)
FULL JOIN (SELECT station_id, probe_ts - INTERVAL 1 HOUR AS hour_ts, num_bikes_available AS end_bikes FROM readings)
USING (station_id, hour_ts)
"""

PROXY_VS_TRIP_FLOW = f"""
WITH {HOURLY}
SELECT h.station_id, count(*) AS paired_hours,
    avg(flow_proxy - net_flow) AS mean_gap, avg(abs(flow_proxy - net_flow)) AS mean_abs_gap
FROM ({FLOW_PROXY}) p JOIN hourly h ON h.station_id = p.station_id AND h.ts = p.hour_ts
WHERE flow_proxy IS NOT NULL GROUP BY 1
"""


def build_live_features_sql(
    requests_sql: str,
    snapshots_table: str,
    snapshot_filter: str = "true",
    hourly_filter: str = "true",
) -> str:
    """Build the live features SQL. Filters select the snapshots (s) and hourly rows (h) visible to each request (r)."""

    def nearest_reading_sql(ts_expr: str) -> str:
        return f"""(
        SELECT first(s.num_bikes_available ORDER BY abs(epoch_us(s.ts) - epoch_us({ts_expr})), s.ts)::DOUBLE
        FROM {snapshots_table} s
        WHERE s.station_id = r.station_id AND abs(epoch_us(s.ts) - epoch_us({ts_expr})) <= 1200000000 AND {snapshot_filter})"""

    def lagged_reading_sql(hours: int) -> str:
        return nearest_reading_sql(f"r.target_ts - INTERVAL {hours} HOUR")

    return f"""
    WITH targets AS (
        SELECT *, date_trunc('hour', timezone('UTC', as_of)) + INTERVAL 1 HOUR AS target FROM ({requests_sql})
    ),
    described AS (
        SELECT * EXCLUDE (target, capacity), timezone('UTC', target) AS target_ts, hour(target)::INTEGER AS hour,
            (isodow(target) - 1)::INTEGER AS day_of_week, (isodow(target) > 5)::INTEGER AS is_weekend, capacity
        FROM targets
    ),
    seasonal AS MATERIALIZED (
        SELECT *, coalesce((
            SELECT avg(net_flow) FROM hourly h
            WHERE h.station_id = r.station_id AND h.hour = r.hour AND h.day_of_week = r.day_of_week AND {hourly_filter}
        ), 0) AS hist_avg_hour_dow
        FROM described r
    )
    SELECT *,
        coalesce({lagged_reading_sql(1)} - {nearest_reading_sql("r.as_of")}, hist_avg_hour_dow) AS lag_1h,
        coalesce({lagged_reading_sql(24)} - {lagged_reading_sql(23)}, hist_avg_hour_dow) AS lag_24h,
        coalesce({lagged_reading_sql(168)} - {lagged_reading_sql(167)}, hist_avg_hour_dow) AS lag_168h
    FROM seasonal r"""


_CURRENT_REQUESTS = f"SELECT station_id, {AS_OF} AS as_of, capacity FROM stations WHERE capacity IS NOT NULL"

LIVE_FEATURES = f"WITH {HOURLY} SELECT * EXCLUDE (as_of) FROM ({build_live_features_sql(_CURRENT_REQUESTS, 'station_status_snapshots')})"

_REPLAY_REQUESTS = f"""
SELECT station_id, {AS_OF} - to_hours(24 * unnest(range(40))) AS as_of, capacity
FROM stations WHERE capacity IS NOT NULL
"""

_REPLAY_FEATURES = build_live_features_sql(
    _REPLAY_REQUESTS,
    "station_status_snapshots",
    "s.ts <= r.as_of",
    "h.date < timezone('UTC', r.as_of)::DATE",
)

LIVE_FEATURES_REPLAY = f"WITH {HOURLY} SELECT * FROM ({_REPLAY_FEATURES})"


def build_snapshot_features_sql(snapshot_filter: str) -> str:
    """Build the anomaly features SQL for snapshots matching ``snapshot_filter``."""
    return f"""
    SELECT station_id, ts, hour, day_of_week, bikes / nullif(capacity, 0) AS occupancy_ratio,
        bikes - lag(bikes) OVER (PARTITION BY station_id ORDER BY ts) AS rate_of_change,
        avg(bikes) OVER earlier AS hist_avg_hour_dow,
        bikes - avg(bikes) OVER earlier AS deviation_from_hist_avg
    FROM (
        SELECT station_id, ts, num_bikes_available::BIGINT AS bikes, capacity,
            hour(timezone('UTC', ts))::INTEGER AS hour, (isodow(timezone('UTC', ts)) - 1)::INTEGER AS day_of_week
        FROM station_status_snapshots JOIN stations USING (station_id) WHERE {snapshot_filter}
    )
    WINDOW earlier AS (
        PARTITION BY station_id, hour, day_of_week ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )"""


ANOMALY_FEATURES = build_snapshot_features_sql(f"ts >= {AS_OF} - INTERVAL 720 HOUR")
