"""DuckDB SQL equivalents of the usage queries, excluding approximate queries and those that fit clusters."""

from spokeflow.operators.usage import MEASURES
from spokeflow.queries.demand_sql import HOURLY

SERVED_CLUSTERS = """
served_clusters AS (
    SELECT station_id, cluster_id, cluster_label, model_version FROM station_clusters
    WHERE model_version = (
        SELECT model_version FROM station_clusters ORDER BY computed_at DESC, model_version DESC LIMIT 1
    )
)"""

AVG_TRIP_DURATION = """
SELECT station_id, count(*) AS trip_count,
    avg(epoch_us(ended_at) - epoch_us(started_at)) / 60000000 AS avg_trip_duration_min
FROM trips JOIN stations ON start_station_id = short_name WHERE ended_at > started_at GROUP BY station_id
"""

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0) AS z_{name}"
    for name in MEASURES
)

USAGE = f"""
days AS (
    SELECT station_id, date, sum(departures)::BIGINT AS departures, sum(departures + arrivals)::BIGINT AS activity,
        isodow(date) > 5 AS is_weekend
    FROM hourly GROUP BY station_id, date
),
summaries AS (
    SELECT station_id, avg(activity) AS avg_trips_per_day,
        avg(departures) FILTER (NOT is_weekend) AS weekday_avg_departures,
        avg(departures) FILTER (is_weekend) AS weekend_avg_departures,
        weekday_avg_departures / (coalesce(weekend_avg_departures, 0) + 0.001) AS weekday_weekend_ratio
    FROM days GROUP BY station_id
),
profiles AS (
    SELECT station_id, hour, sum(departures)::BIGINT AS total_departures,
        row_number() OVER (PARTITION BY station_id ORDER BY sum(departures) DESC, hour) = 1 AS is_peak
    FROM hourly GROUP BY station_id, hour
),
usage_features AS MATERIALIZED (
    SELECT station_id, avg_trips_per_day, weekday_weekend_ratio, peak_hour, avg_trip_duration_min, net_flow_variance
    FROM summaries
    JOIN (SELECT station_id, hour AS peak_hour FROM profiles WHERE is_peak) USING (station_id)
    JOIN (SELECT station_id, var_samp(net_flow) AS net_flow_variance FROM hourly GROUP BY station_id) USING (station_id)
    LEFT JOIN ({AVG_TRIP_DURATION}) USING (station_id)
),
complete_usage AS (SELECT * FROM usage_features WHERE COLUMNS(*) IS NOT NULL),
scores AS (SELECT station_id, {_Z_SCORES} FROM complete_usage)"""

DAILY_ROLLUP = f"WITH {HOURLY}, {USAGE} SELECT * FROM days"

USAGE_SUMMARY = f"WITH {HOURLY}, {USAGE} SELECT * FROM summaries"

HOUR_PROFILE = f"WITH {HOURLY}, {USAGE} SELECT * FROM profiles"

USAGE_FEATURES = f"WITH {HOURLY}, {USAGE} SELECT * FROM usage_features"

STANDARDIZE_USAGE = f"WITH {HOURLY}, {USAGE} SELECT * FROM scores"

LABEL_CLUSTERS = f"""
WITH {HOURLY}, {USAGE}
SELECT *, CASE
    WHEN weekday_weekend_ratio > 1.3 AND avg_trips_per_day > 0 THEN 'commuter hub'
    WHEN weekday_weekend_ratio < 0.8 THEN 'leisure / weekend'
    ELSE 'balanced / mixed'
END AS cluster_label
FROM (
    SELECT model_version, cluster_id, count(*) AS members, {", ".join(f"avg({name}) AS {name}" for name in MEASURES)}
    FROM station_clusters JOIN complete_usage USING (station_id) GROUP BY 1, 2
)
"""

CLUSTER_SILHOUETTE = f"""
WITH {HOURLY}, {USAGE}, {SERVED_CLUSTERS},
members AS MATERIALIZED (SELECT * FROM scores JOIN served_clusters USING (station_id)),
mean_distances AS (
    SELECT p.station_id, p.cluster_id, q.cluster_id AS other_id,
        avg(sqrt({" + ".join(f"pow(p.z_{name} - q.z_{name}, 2)" for name in MEASURES)})) AS distance
    FROM members p JOIN members q ON p.station_id <> q.station_id GROUP BY 1, 2, 3
)
SELECT station_id, cluster_id, coalesce((b - a) / nullif(greatest(a, b), 0), 0) AS silhouette
FROM (
    SELECT station_id, cluster_id,
        min(distance) FILTER (other_id = cluster_id) AS a, min(distance) FILTER (other_id <> cluster_id) AS b
    FROM mean_distances GROUP BY 1, 2
)
WHERE b IS NOT NULL
"""
