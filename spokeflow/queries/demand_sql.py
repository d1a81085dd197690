"""DuckDB reference SQL for the demand queries."""

from spokeflow.queries import DEFAULT_AS_OF

AS_OF = f"TIMESTAMPTZ '{DEFAULT_AS_OF.isoformat()}'"


def _endpoint_counts_sql(trips_table: str) -> str:
    return f"""
    SELECT short_name, hour_start, coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals
    FROM (
        SELECT start_station_id AS short_name, date_trunc('hour', timezone('UTC', started_at)) AS hour_start,
            count(*) AS departures
        FROM {trips_table} WHERE start_station_id IS NOT NULL GROUP BY 1, 2
    ) FULL JOIN (
        SELECT end_station_id AS short_name, date_trunc('hour', timezone('UTC', ended_at)) AS hour_start,
            count(*) AS arrivals
        FROM {trips_table} WHERE end_station_id IS NOT NULL GROUP BY 1, 2
    ) USING (short_name, hour_start)"""


def hourly_demand_sql(trips_table: str) -> str:
    """Return SQL that aggregates ``trips_table`` into hourly demand."""
    return f"""
    SELECT station_id, hour_start::DATE AS date, hour(hour_start)::INTEGER AS hour,
        departures, arrivals, departures - arrivals AS net_flow
    FROM ({_endpoint_counts_sql(trips_table)}) JOIN stations USING (short_name)"""


HOURLY = f"""
hourly AS MATERIALIZED (
    SELECT *, timezone('UTC', date + to_hours(hour)) AS ts, (isodow(date) - 1)::INTEGER AS day_of_week
    FROM ({hourly_demand_sql("trips")})
)"""

RECENT = f"recent AS (SELECT station_id, ts, net_flow FROM hourly WHERE date >= timezone('UTC', {AS_OF})::DATE - 90)"


def _features_sql(series_table: str) -> str:
    return f"""
    SELECT station_id, ts, net_flow, hour, day_of_week, (day_of_week >= 5)::INTEGER AS is_weekend, capacity,
        avg(net_flow) OVER (
            PARTITION BY station_id, hour, day_of_week ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS hist_avg_hour_dow,
        lag(net_flow, 1) OVER in_time AS lag_1h,
        lag(net_flow, 24) OVER in_time AS lag_24h,
        lag(net_flow, 168) OVER in_time AS lag_168h
    FROM (
        SELECT *, hour(timezone('UTC', ts))::INTEGER AS hour, (isodow(timezone('UTC', ts)) - 1)::INTEGER AS day_of_week
        FROM {series_table}
    ) JOIN stations USING (station_id)
    WINDOW in_time AS (PARTITION BY station_id ORDER BY ts)"""


SPLIT = f"""{RECENT},
demand_features AS MATERIALIZED ({_features_sql("recent")}),
complete_demand AS (SELECT * FROM demand_features WHERE COLUMNS(*) IS NOT NULL),
cutoff AS (
    SELECT ts FROM complete_demand QUALIFY row_number() OVER (ORDER BY ts) - 1 = 4 * count(*) OVER () // 5
),
sides AS (
    SELECT *, if(ts < (SELECT ts FROM cutoff), 'train', 'test') AS side, (SELECT ts FROM cutoff) AS cutoff_ts
    FROM complete_demand
)"""

HOURLY_STATION_DEMAND = hourly_demand_sql("trips")

HOURLY_ENDPOINT_COUNTS = f"""
SELECT short_name, hour_start::DATE AS date, hour(hour_start)::INTEGER AS hour,
    departures, arrivals, departures - arrivals AS net_flow
FROM ({_endpoint_counts_sql("trips")})
"""

ACTUAL_NET_FLOW = f"WITH {HOURLY} SELECT station_id, ts, net_flow FROM hourly"

SEASONAL_MEAN = f"""
WITH {HOURLY}
SELECT station_id, day_of_week, hour, count(*) AS observed_hours, avg(net_flow) AS hist_avg_hour_dow
FROM hourly GROUP BY 1, 2, 3
"""

DEMAND_FEATURES = f"WITH {HOURLY}, {RECENT} {_features_sql('recent')}"

DENSE_DEMAND_FEATURES = f"""
WITH {HOURLY}, {RECENT},
all_hours AS (
    SELECT station_id, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts FROM recent GROUP BY station_id
),
filled AS (
    SELECT station_id, ts, coalesce(net_flow, 0) AS net_flow FROM all_hours LEFT JOIN recent USING (station_id, ts)
)
{_features_sql("filled")}
"""

CHRONOLOGICAL_SPLIT = (
    f"WITH {HOURLY}, {SPLIT} SELECT station_id, ts, side, cutoff_ts FROM sides"
)

NAIVE_BASELINE = f"""
WITH {HOURLY}, {SPLIT}
SELECT count(*) AS test_rows, avg(abs(lag_168h - net_flow)) AS mae, sqrt(avg(pow(lag_168h - net_flow, 2))) AS rmse
FROM sides WHERE side = 'test'
"""
