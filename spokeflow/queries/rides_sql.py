"""DuckDB SQL equivalents of the ride ingestion queries, excluding those that extract zip archives."""

from spokeflow.queries.demand_sql import AS_OF, hourly_demand_sql

MERGED_TRIPS = """
merged_trips AS (
    SELECT * FROM trips
    UNION ALL
    SELECT ride_id, rideable_type, started_at, ended_at, start_station_id, end_station_id, member_casual
    FROM trip_rows ANTI JOIN trips USING (ride_id)
    WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY yyyymm, file_name, row_no) = 1
)"""

AVAILABLE_MONTHS = r"""
SELECT left(object_key, 6) AS yyyymm, count(*) AS archives
FROM trip_archives WHERE regexp_full_match(object_key, '[0-9]{6}-tripdata\.zip') GROUP BY 1
"""

MISSING_MONTHS = f"""
WITH months AS (
    SELECT (date_trunc('month', timezone('UTC', {AS_OF})) - to_months(back::INTEGER))::DATE AS month_start
    FROM range(1, 13) AS months_back(back)
),
counted AS (
    SELECT strftime(month_start, '%Y%m') AS yyyymm, month_start, (month_start + INTERVAL 1 MONTH)::DATE AS month_end,
        (SELECT count(*) FROM trip_archives WHERE object_key = strftime(month_start, '%Y%m-tripdata.zip')) AS archives,
        strftime(month_start, '%Y%m') IN (SELECT yyyymm FROM ingested_trip_months) AS loaded
    FROM months
)
SELECT *, archives > 0 AND NOT loaded AS missing FROM counted
"""

TRIP_STATION_NAMES = """
SELECT short_name, name
FROM (
    SELECT start_station_id AS short_name, start_station_name AS name, yyyymm, file_name, 0 AS side, row_no
    FROM trip_rows
    UNION ALL
    SELECT end_station_id, end_station_name, yyyymm, file_name, 1, row_no FROM trip_rows
)
WHERE short_name IS NOT NULL AND name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY short_name ORDER BY yyyymm, file_name, side, row_no) = 1
"""

INFER_LEGACY_STATIONS = f"""
SELECT 'legacy:' || short_name AS station_id, short_name, name, NULL::DOUBLE AS lat, NULL::DOUBLE AS lon,
    NULL::INTEGER AS capacity, {AS_OF} AS first_seen, {AS_OF} AS last_seen,
    'legacy:' || short_name NOT IN (SELECT station_id FROM stations) AS inserted
FROM ({TRIP_STATION_NAMES}) ANTI JOIN stations USING (short_name)
"""

GUARDED_TRIP_LOAD = f"""
WITH codes AS (
    SELECT short_name FROM stations WHERE short_name IS NOT NULL
    UNION SELECT short_name FROM ({INFER_LEGACY_STATIONS}) WHERE inserted
),
checked AS (
    SELECT yyyymm, file_name, row_no, ride_id, ride_id IS NULL OR started_at IS NULL OR ended_at IS NULL AS lacking,
        start_station_id IS NOT NULL AND start_station_id NOT IN (SELECT * FROM codes)
            OR end_station_id IS NOT NULL AND end_station_id NOT IN (SELECT * FROM codes) AS dangling
    FROM (SELECT DISTINCT * FROM trip_rows)
)
SELECT yyyymm, file_name, row_no, ride_id, CASE
    WHEN lacking THEN 'not_null'
    WHEN ride_id IN (SELECT ride_id FROM trips) OR bool_or(NOT lacking AND NOT dangling) OVER (
        PARTITION BY ride_id ORDER BY yyyymm, file_name, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) THEN 'duplicate'
    WHEN dangling THEN 'foreign_key'
    ELSE 'inserted'
END AS outcome
FROM checked
"""

APPEND_TRIPS = f"WITH {MERGED_TRIPS} SELECT * FROM merged_trips"

MARK_MONTHS_LOADED = f"""
SELECT yyyymm, count(DISTINCT (file_name, row_no)) AS row_count, {AS_OF} AS loaded_at FROM trip_rows GROUP BY yyyymm
UNION ALL
SELECT * FROM ingested_trip_months ANTI JOIN trip_rows USING (yyyymm)
"""

REBUILD_HOURLY_RANGE = f"""
WITH {MERGED_TRIPS}, delivered AS (SELECT min(yyyymm) AS first_month, max(yyyymm) AS last_month FROM trip_rows)
SELECT * FROM ({hourly_demand_sql("merged_trips")}) h
SEMI JOIN delivered ON strftime(h.date, '%Y%m') BETWEEN first_month AND last_month
UNION ALL
SELECT * FROM ({hourly_demand_sql("trips")}) h
ANTI JOIN delivered ON strftime(h.date, '%Y%m') BETWEEN first_month AND last_month
"""

MONTH_BOUNDARY_OVERLAP = """
SELECT yyyymm,
    strftime(timezone('UTC', started_at), '%Y%m') AS start_month,
    strftime(timezone('UTC', ended_at), '%Y%m') AS end_month,
    count(*) AS records,
    count(DISTINCT ride_id) AS rides,
    count(DISTINCT ride_id) FILTER (ride_id IN (SELECT ride_id FROM trips)) AS stored_rides
FROM (SELECT DISTINCT * FROM trip_rows)
WHERE ride_id IS NOT NULL AND started_at IS NOT NULL AND ended_at IS NOT NULL
GROUP BY 1, 2, 3
"""


def _build_constraint_sql(table: str, **violation_exprs: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS checked_rows, {count_expr} AS violations "
        f"FROM (SELECT DISTINCT * FROM {table})"
        for rule, count_expr in violation_exprs.items()
    )


def _build_ride_constraint_sql(table: str) -> str:
    codes_sql = "(SELECT short_name FROM stations WHERE short_name IS NOT NULL)"
    return _build_constraint_sql(
        table,
        not_null="count(*) FILTER (ride_id IS NULL OR started_at IS NULL OR ended_at IS NULL)",
        unique="count(ride_id) - count(DISTINCT ride_id)",
        foreign_key=f"""count(*) FILTER (start_station_id IS NOT NULL AND start_station_id NOT IN {codes_sql}
            OR end_station_id IS NOT NULL AND end_station_id NOT IN {codes_sql})""",
    )


def _build_station_constraint_sql(
    table: str, key_cols: str, value_cols: str, **extra_rules: str
) -> str:
    any_null = " OR ".join(
        f"{name} IS NULL"
        for name in f"station_id, {key_cols}, {value_cols}".split(", ")
    )
    return _build_constraint_sql(
        table,
        not_null=f"count(*) FILTER ({any_null})",
        unique=f"count(*) - count(DISTINCT (station_id, {key_cols}))",
        foreign_key="count(*) FILTER (station_id NOT IN (SELECT station_id FROM stations))",
        **extra_rules,
    )


CONSTRAINT_AUDIT = " UNION ALL ".join(
    [
        _build_ride_constraint_sql("trips"),
        _build_ride_constraint_sql("trip_rows"),
        _build_constraint_sql(
            "stations",
            not_null="count(*) FILTER (station_id IS NULL OR name IS NULL)",
            unique="count(short_name) - count(DISTINCT short_name)",
        ),
        _build_station_constraint_sql(
            "station_status_snapshots",
            "ts",
            "num_bikes_available, num_docks_available, is_renting, is_returning",
        ),
        _build_station_constraint_sql(
            "model_predictions",
            "target_ts, model_version",
            "predicted_value, generated_at",
        ),
        _build_station_constraint_sql(
            "anomaly_flags",
            "ts, risk_type, model_version",
            "severity_score",
            check="count(*) FILTER (risk_type NOT IN ('stockout', 'overflow'))",
        ),
        _build_station_constraint_sql(
            "station_clusters",
            "model_version",
            "cluster_id, cluster_label, computed_at",
        ),
    ]
)
