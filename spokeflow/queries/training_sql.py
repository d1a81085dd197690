"""DuckDB SQL equivalents of the pre-training checks. Queries that fit models have no SQL equivalent."""

from spokeflow.queries.demand_sql import AS_OF, HOURLY, SPLIT
from spokeflow.queries.stock_sql import ANOMALY_FEATURES
from spokeflow.queries.usage_sql import USAGE

READINESS_GATE = f"""
SELECT recent_snapshots, trip_count, reason IS NULL AS ready, reason,
    CASE WHEN reason IS NULL THEN strftime(timezone('UTC', {AS_OF}), '%Y%m%dT%H%M%SZ') END AS model_version
FROM (
    SELECT *,
        CASE WHEN recent_snapshots = 0 THEN 'no recent snapshots' WHEN trip_count = 0 THEN 'no trips' END AS reason
    FROM (
        SELECT count(*) AS recent_snapshots, (SELECT count(*) FROM trips) AS trip_count
        FROM station_status_snapshots WHERE ts >= {AS_OF} - INTERVAL 60 MINUTE
    )
)
"""

TRAINING_INPUT_GUARDS = f"""
WITH {HOURLY}, {SPLIT}, {USAGE}, anomaly_features AS ({ANOMALY_FEATURES})
SELECT guard, found, required::BIGINT AS required, found >= required AS passed
FROM (
    SELECT 'demand_history' AS guard, count(*) AS found, 1 AS required FROM demand_features
    UNION ALL SELECT 'demand_complete', count(*), 1 FROM complete_demand
    UNION ALL SELECT 'demand_train', count(*), 1 FROM sides WHERE side = 'train'
    UNION ALL SELECT 'demand_test', count(*), 1 FROM sides WHERE side = 'test'
    UNION ALL SELECT 'snapshot_history', count(*), 1 FROM anomaly_features
    UNION ALL SELECT 'snapshot_complete', count(*), 1 FROM anomaly_features WHERE COLUMNS(*) IS NOT NULL
    UNION ALL SELECT 'usage_complete', count(*), 8 FROM complete_usage
)
"""
