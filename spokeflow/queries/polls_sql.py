"""DuckDB reference SQL for the poll queries."""

from spokeflow.queries.demand_sql import HOURLY_STATION_DEMAND

FEED_ENTRY_CTES = """
polls AS MATERIALIZED (
    SELECT poll_id, feed_name, polled_at,
        CASE WHEN json_valid(information_json) THEN json_extract(information_json, '$.data.stations') END AS listed,
        CASE WHEN json_valid(status_json) THEN json_extract(status_json, '$.data.stations') END AS reported
    FROM (SELECT DISTINCT * FROM feed_polls)
),
lists AS MATERIALIZED (
    SELECT poll_id, feed_name, polled_at,
        CASE WHEN json_type(listed) = 'ARRAY' THEN json_extract(listed, '$[*]') END AS information,
        CASE WHEN json_type(reported) = 'ARRAY' THEN json_extract(reported, '$[*]') END AS status
    FROM polls
),
listings AS MATERIALIZED (
    SELECT poll_id, "position"::INTEGER AS "position", polled_at,
        e ->> 'station_id' AS station_id, e ->> 'short_name' AS short_name, e ->> 'name' AS name,
        (e ->> 'lat')::DOUBLE AS lat, (e ->> 'lon')::DOUBLE AS lon, (e ->> 'capacity')::INTEGER AS capacity
    FROM (
        SELECT poll_id, polled_at, unnest(information) AS e, generate_subscripts(information, 1) AS "position"
        FROM lists
    )
),
reports AS MATERIALIZED (
    SELECT poll_id, "position"::INTEGER AS "position", e ->> 'station_id' AS station_id,
        coalesce(to_timestamp(nullif((e ->> 'last_reported')::BIGINT, 0)), polled_at) AS ts,
        coalesce((e ->> 'num_bikes_available')::INTEGER, 0) AS num_bikes_available,
        coalesce((e ->> 'num_docks_available')::INTEGER, 0) AS num_docks_available,
        coalesce((e ->> 'is_renting') IN ('true', '1'), false) AS is_renting,
        coalesce((e ->> 'is_returning') IN ('true', '1'), false) AS is_returning
    FROM (SELECT poll_id, polled_at, unnest(status) AS e, generate_subscripts(status, 1) AS "position" FROM lists)
)"""

STATUS_VALIDATION_CTES = """
report_faults AS (
    SELECT poll_id, "position", CASE
        WHEN station_id IS NULL OR station_id = '' THEN 'empty id'
        WHEN num_bikes_available < 0 OR num_docks_available < 0 THEN 'negative'
        WHEN num_bikes_available::BIGINT + num_docks_available > 500 THEN 'implausibly large'
    END AS fault
    FROM reports
),
status_verdicts AS (
    SELECT poll_id, coalesce(len(status), 0) AS entries, CASE
        WHEN status IS NULL THEN 'unreadable'
        WHEN len(status) = 0 THEN 'zero rows'
        ELSE (SELECT arg_min(fault, "position") FROM report_faults f WHERE f.poll_id = p.poll_id AND fault IS NOT NULL)
    END AS reason
    FROM lists p
)"""

INFORMATION_VALIDATION_CTES = """
own_faults AS MATERIALIZED (
    SELECT poll_id, coalesce(len(information), 0) AS entries, CASE
        WHEN information IS NULL THEN 'unreadable'
        WHEN len(information) = 0 THEN 'zero rows'
        WHEN poll_id IN (SELECT poll_id FROM listings WHERE station_id IS NULL OR name IS NULL) THEN 'missing field'
        WHEN poll_id IN (
            SELECT poll_id FROM listings l JOIN stations s USING (short_name) WHERE l.station_id <> s.station_id
            UNION
            SELECT poll_id FROM listings WHERE short_name IS NOT NULL
            GROUP BY poll_id, short_name HAVING count(DISTINCT station_id) > 1
        ) THEN 'code taken'
    END AS reason
    FROM lists
),
open_claims AS (SELECT * FROM listings WHERE poll_id IN (SELECT poll_id FROM own_faults WHERE reason IS NULL)),
contenders AS MATERIALIZED (
    SELECT poll_id, row_number() OVER (ORDER BY poll_id) AS turn, list([short_name, station_id]) AS claims
    FROM open_claims
    WHERE short_name IN (SELECT short_name FROM open_claims GROUP BY 1 HAVING count(DISTINCT station_id) > 1)
    GROUP BY poll_id
),
outrun AS MATERIALIZED (
    WITH RECURSIVE applied (turn, poll_id, lost, granted) AS (
        SELECT 0::BIGINT, NULL::BIGINT, false, []::VARCHAR[][]
        UNION ALL
        SELECT turn, poll_id, lost, if(lost, granted, granted || claims)
        FROM (
            SELECT c.turn, c.poll_id, granted, claims, len(list_filter(
                claims, lambda claim: len(list_filter(granted, lambda g: g[1] = claim[1] AND g[2] <> claim[2])) > 0
            )) > 0 AS lost
            FROM applied a JOIN contenders c ON c.turn = a.turn + 1
        )
    )
    SELECT poll_id, 'code taken' AS reason FROM applied WHERE lost
),
information_verdicts AS (
    SELECT poll_id, entries, coalesce(f.reason, o.reason) AS reason FROM own_faults f LEFT JOIN outrun o USING (poll_id)
),
passing_listings AS (
    SELECT * FROM listings WHERE poll_id IN (SELECT poll_id FROM information_verdicts WHERE reason IS NULL)
)"""

INGEST_CTES = f"""{FEED_ENTRY_CTES}, {STATUS_VALIDATION_CTES}, {INFORMATION_VALIDATION_CTES},
with_strangers AS (
    SELECT DISTINCT poll_id FROM reports r
    WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = r.station_id)
      AND NOT EXISTS (SELECT 1 FROM passing_listings l WHERE l.station_id = r.station_id AND l.poll_id <= r.poll_id)
),
verdicts AS MATERIALIZED (
    SELECT poll_id, feed_name, polled_at, s.entries AS offered, i.reason IS NULL AS information_passed, CASE
        WHEN i.reason IS NOT NULL THEN 'information: ' || i.reason
        WHEN s.reason IS NOT NULL THEN 'status: ' || s.reason
        WHEN poll_id IN (SELECT poll_id FROM with_strangers) THEN 'status: unknown station'
    END AS reason
    FROM lists JOIN information_verdicts i USING (poll_id) JOIN status_verdicts s USING (poll_id)
),
added_snapshots AS MATERIALIZED (
    SELECT station_id, ts, num_bikes_available, num_docks_available, is_renting, is_returning, poll_id
    FROM reports ANTI JOIN station_status_snapshots USING (station_id, ts)
    WHERE poll_id IN (SELECT poll_id FROM verdicts WHERE reason IS NULL)
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY poll_id, "position") = 1
)"""

FEED_CATALOG = """
WITH documents AS MATERIALIZED (
    SELECT DISTINCT poll_id,
        CASE WHEN json_valid(discovery_json) THEN json_extract(discovery_json, '$.data') END AS data
    FROM feed_polls
),
blocks AS (
    SELECT poll_id, json_extract(
        CASE WHEN len(json_keys(data, '$.en')) > 0 THEN json_extract(data, '$.en')
            ELSE json_extract(data, '$.*')[1] END,
        '$.feeds[*]'
    ) AS feeds
    FROM documents
),
listed AS (
    SELECT poll_id, feed ->> 'name' AS name, feed ->> 'url' AS url, place
    FROM (SELECT poll_id, unnest(feeds) AS feed, generate_subscripts(feeds, 1) AS place FROM blocks)
)
SELECT poll_id, name, url FROM listed WHERE name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY poll_id, name ORDER BY place DESC) = 1
"""

READ_STATION_INFORMATION = f"""
WITH {FEED_ENTRY_CTES}
SELECT * FROM listings WHERE poll_id NOT IN (SELECT poll_id FROM listings WHERE station_id IS NULL OR name IS NULL)
"""

READ_STATION_STATUS = f"WITH {FEED_ENTRY_CTES} SELECT * FROM reports"

STATION_FEED_GATE = f"""
WITH {FEED_ENTRY_CTES}, {INFORMATION_VALIDATION_CTES}
SELECT poll_id, entries, reason IS NULL AS passed, reason FROM information_verdicts
"""

STATUS_QUALITY_GATE = f"""
WITH {FEED_ENTRY_CTES}, {STATUS_VALIDATION_CTES}
SELECT poll_id, entries, reason IS NULL AS passed, reason FROM status_verdicts
"""

POLL_VERDICTS = f"""
WITH {INGEST_CTES}
SELECT poll_id, feed_name, polled_at, offered, information_passed, reason IS NULL AS accepted, reason FROM verdicts
"""

UPSERT_STATIONS = f"""
WITH {FEED_ENTRY_CTES}, {INFORMATION_VALIDATION_CTES},
last_listings AS (
    SELECT *, first_value(polled_at) OVER (PARTITION BY station_id ORDER BY poll_id) AS first_listed
    FROM passing_listings
    QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY poll_id DESC, "position" DESC) = 1
)
SELECT l.station_id, l.short_name, l.name, l.lat, l.lon, l.capacity,
    coalesce(s.first_seen, l.first_listed) AS first_seen, l.polled_at AS last_seen
FROM last_listings l LEFT JOIN stations s USING (station_id)
UNION ALL
SELECT * FROM stations ANTI JOIN last_listings USING (station_id)
"""

INGEST_LIVE_STATUS = f"""
WITH {INGEST_CTES}
SELECT * FROM station_status_snapshots UNION ALL SELECT * EXCLUDE (poll_id) FROM added_snapshots
"""

APPEND_SNAPSHOTS = f"""
WITH {INGEST_CTES}
SELECT poll_id, feed_name, offered, (SELECT count(*) FROM added_snapshots a WHERE a.poll_id = v.poll_id) AS inserted
FROM verdicts v WHERE reason IS NULL
"""

_HISTORY_KEYS = {
    "hourly_rows": (f"({HOURLY_STATION_DEMAND})", "date, hour"),
    "snapshot_rows": ("station_status_snapshots", "ts"),
    "prediction_rows": ("model_predictions", "target_ts, model_version"),
    "flag_rows": ("anomaly_flags", "ts, risk_type, model_version"),
    "cluster_rows": ("station_clusters", "model_version"),
}
_HISTORY_COUNTS = ", ".join(
    f"(SELECT count(DISTINCT ({key})) FROM {table} h WHERE h.station_id IN (s.station_id, s.replaced_id)) AS {name}"
    for name, (table, key) in _HISTORY_KEYS.items()
)

MERGE_PLACEHOLDER_STATIONS = f"""
WITH RECURSIVE claims AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY poll_id, position) AS number, * FROM (
        SELECT i.*, s.first_seen, s.station_id AS replaced_id
        FROM ({READ_STATION_INFORMATION}) i JOIN stations s USING (short_name)
        WHERE s.station_id = 'legacy:' || short_name AND NOT starts_with(i.station_id, 'legacy:')
            AND i.station_id NOT IN (SELECT station_id FROM stations)
        QUALIFY row_number() OVER (PARTITION BY short_name, i.station_id ORDER BY poll_id, position) = 1
    )
),
walk(step, codes, ids, won) AS (
    SELECT 0::BIGINT, []::VARCHAR[], []::VARCHAR[], false
    UNION ALL
    SELECT number, if(free, codes || [short_name], codes), if(free, ids || [station_id], ids), free FROM (
        SELECT *, NOT list_contains(codes, short_name) AND NOT list_contains(ids, station_id) AS free
        FROM walk JOIN claims ON number = step + 1
    )
),
winners AS (SELECT claims.* FROM claims JOIN walk ON number = step WHERE won),
merged AS (
    SELECT station_id, short_name, name, lat, lon, capacity, first_seen, polled_at AS last_seen, replaced_id
    FROM winners
    UNION ALL SELECT *, NULL FROM stations WHERE station_id NOT IN (SELECT replaced_id FROM winners)
)
SELECT *, {_HISTORY_COUNTS} FROM merged s
"""
