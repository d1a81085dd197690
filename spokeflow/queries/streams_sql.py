"""DuckDB SQL for the expected results of the streaming queries."""

from spokeflow.queries.dashboard_sql import LATEST_STATUS
from spokeflow.queries.demand_sql import HOURLY, hourly_demand_sql
from spokeflow.queries.polls_sql import INGEST_CTES, UPSERT_STATIONS
from spokeflow.queries.rides_sql import MERGED_TRIPS
from spokeflow.queries.stock_sql import (
    build_live_features_sql,
    build_snapshot_features_sql,
)

STREAM_STATUS_INGEST = f"WITH {INGEST_CTES} SELECT * FROM added_snapshots"

STREAM_STATION_UPSERT = UPSERT_STATIONS

STREAM_LATEST_STATUS = f"""
SELECT * FROM ({LATEST_STATUS})
JOIN (SELECT station_id, count(*) AS reports FROM station_status_snapshots GROUP BY station_id) USING (station_id)
"""

STREAM_ANOMALY_FEATURES = build_snapshot_features_sql("true")

STREAM_HOURLY_DEMAND = f"WITH {MERGED_TRIPS} {hourly_demand_sql('merged_trips')}"

_LATEST_REQUESTS = """
SELECT station_id, poll_id, polled_at AS as_of, capacity
FROM reports JOIN verdicts USING (poll_id) JOIN stations USING (station_id)
WHERE reason IS NULL AND capacity IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY station_id, date_trunc('hour', timezone('UTC', polled_at)) ORDER BY poll_id DESC
) = 1
"""

# Every column of the live forecast stream that does not depend on the fitted model.
LIVE_FORECAST_INPUTS = f"""
WITH {INGEST_CTES}, {HOURLY},
all_snapshots AS (SELECT * FROM station_status_snapshots UNION ALL BY NAME SELECT * FROM added_snapshots)
SELECT station_id, target_ts, as_of AS generated_at, hist_avg_hour_dow, lag_1h, lag_24h, lag_168h
FROM ({build_live_features_sql(_LATEST_REQUESTS, "all_snapshots", "coalesce(s.poll_id <= r.poll_id, true)")})
"""
