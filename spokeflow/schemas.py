"""Columns, natural keys and partitioning for all tables. Schemas are never inferred.

A station has two string identifiers. Rides reference its short code (``stations.short_name``);
all other tables use ``station_id``.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from spokeflow.functions import clock
from spokeflow.partitioning import Partitioning, TimePartitionColumn, day_of, week_of


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, key and storage layout.

    When the key determines a row's partition, keyed writes read only the affected partitions.
    ``provenance`` columns identify a row's source input; jobs populate them, and reads include them only on request.
    ``sorted_by_key`` can be disabled for tables that are only scanned and never used for point lookups.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    partitions: Partitioning = Partitioning()
    key_decides_partition: bool = True
    provenance: Mapping[str, str] = field(default_factory=dict)
    sorted_by_key: bool = True

    @property
    def stored_columns(self) -> dict[str, str]:
        """The public columns followed by the provenance columns."""
        return {**self.columns, **self.provenance}

    @property
    def write_order(self) -> list[str]:
        """The columns used to sort rows within each write task."""
        return [*self.partitions.columns, *(self.key if self.sorted_by_key else ())]


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# The fields of a ride export, in header order.
RIDE_FIELDS = {
    "ride_id": "string",
    "rideable_type": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "start_station_name": "string",
    "start_station_id": "string",
    "end_station_name": "string",
    "end_station_id": "string",
    "start_lat": "double",
    "start_lng": "double",
    "end_lat": "double",
    "end_lng": "double",
    "member_casual": "string",
}

# Landing tables

FEED_POLLS = TableSpec(
    "feed_polls",
    {
        "poll_id": "bigint",
        "feed_name": "string",
        "polled_at": "timestamp",
        "discovery_json": "string",
        "information_json": "string",
        "status_json": "string",
    },
    key=("poll_id",),
)

TRIP_ARCHIVES = TableSpec(
    "trip_archives",
    {"archive_id": "bigint", "object_key": "string", "content": "binary"},
    key=("archive_id",),
)

TRIP_ROWS = TableSpec(
    "trip_rows",
    {**RIDE_FIELDS, "yyyymm": "string", "file_name": "string", "row_no": "bigint"},
    key=("yyyymm", "file_name", "row_no"),
)

# Bike-share network tables

STATIONS = TableSpec(
    "stations",
    {
        "station_id": "string",
        "short_name": "string",
        "name": "string",
        "lat": "double",
        "lon": "double",
        "capacity": "int",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
    },
    key=("station_id",),
    provenance={"poll_id": "bigint", "archive_id": "bigint"},
)

# Maps each short code to the first station that used it. No other station in the feed may reuse the code.
CODE_OWNERS = TableSpec(
    "code_owners", {"short_name": "string", "station_id": "string"}, key=("short_name",)
)

SNAPSHOTS = TableSpec(
    "station_status_snapshots",
    {
        "station_id": "string",
        "ts": "timestamp",
        "num_bikes_available": "int",
        "num_docks_available": "int",
        "is_renting": "boolean",
        "is_returning": "boolean",
    },
    key=("station_id", "ts"),
    partitions=Partitioning((day_of("ts", "day"),)),
    provenance={"poll_id": "bigint"},
)

TRIPS = TableSpec(
    "trips",
    {
        "ride_id": "string",
        "rideable_type": "string",
        "started_at": "timestamp",
        "ended_at": "timestamp",
        "start_station_id": "string",
        "end_station_id": "string",
        "member_casual": "string",
    },
    key=("ride_id",),
    partitions=Partitioning(
        (day_of("started_at", "start_day"), day_of("ended_at", "end_day"))
    ),
    key_decides_partition=False,
    provenance={"archive_id": "bigint"},
    sorted_by_key=False,
)

INGESTED_TRIP_MONTHS = TableSpec(
    "ingested_trip_months",
    {"yyyymm": "string", "row_count": "bigint", "loaded_at": "timestamp"},
    key=("yyyymm",),
)

HOURLY_DEMAND = TableSpec(
    "hourly_station_demand",
    {
        "station_id": "string",
        "date": "date",
        "hour": "int",
        "departures": "bigint",
        "arrivals": "bigint",
        "net_flow": "bigint",
    },
    key=("station_id", "date", "hour"),
    partitions=Partitioning(
        (TimePartitionColumn("day", "date", clock.utc_date, clock.hour_start),)
    ),
)

# Monthly partial aggregates for the seasonal means by weekday, and fingerprints of their source hourly demand files.
SEASONAL_TOTALS = TableSpec(
    "weekday_totals",
    {
        "yyyymm": "string",
        "station_id": "string",
        "day_of_week": "int",
        "hour": "int",
        "observed_hours": "bigint",
        "total_net_flow": "bigint",
    },
    key=("yyyymm", "day_of_week", "hour", "station_id"),
    partitions=Partitioning(own={"yyyymm": "string", "day_of_week": "int"}),
)
SUMMED_WEEKDAYS = TableSpec(
    "summed_weekdays", {"days": "string", "fingerprint": "bigint"}, key=("days",)
)

# Model results

FORECAST_MODEL = "demand_forecast"
ANOMALY_MODEL = "anomaly_detection"
CLUSTERING_MODEL = "clustering"
SILHOUETTE_METRIC = "silhouette_score"
VERSION_PARTITION = {"model_version": "string"}

PREDICTIONS = TableSpec(
    "model_predictions",
    {
        "station_id": "string",
        "target_ts": "timestamp",
        "predicted_value": "double",
        "model_version": "string",
        "generated_at": "timestamp",
    },
    key=("station_id", "target_ts", "model_version"),
    partitions=Partitioning(
        (day_of("target_ts", "target_day"),), own=VERSION_PARTITION
    ),
    provenance={
        "poll_id": "bigint",
        "hist_avg_hour_dow": "double",
        "lag_1h": "double",
        "lag_24h": "double",
        "lag_168h": "double",
    },
)

ANOMALY_FLAGS = TableSpec(
    "anomaly_flags",
    {
        "station_id": "string",
        "ts": "timestamp",
        "risk_type": "string",
        "severity_score": "double",
        "model_version": "string",
    },
    key=("station_id", "ts", "risk_type", "model_version"),
    partitions=Partitioning(own=VERSION_PARTITION),
)

STATION_CLUSTERS = TableSpec(
    "station_clusters",
    {
        "station_id": "string",
        "cluster_id": "bigint",
        "cluster_label": "string",
        "model_version": "string",
        "computed_at": "timestamp",
    },
    key=("station_id", "model_version"),
    partitions=Partitioning(own=VERSION_PARTITION),
)

MODEL_RUNS = TableSpec(
    "model_runs",
    {
        "model_name": "string",
        "run_ts": "timestamp",
        "metric_name": "string",
        "metric_value": "double",
        "baseline_metric_value": "double",
    },
    key=("model_name", "run_ts", "metric_name"),
)

# Validation logs and quarantine tables

POLL_LOG = TableSpec(
    "poll_log",
    {
        "poll_id": "bigint",
        "feed_name": "string",
        "polled_at": "timestamp",
        "offered": "bigint",
        "information_passed": "boolean",
        "accepted": "boolean",
        "reason": "string",
    },
    key=("poll_id",),
    partitions=Partitioning((day_of("polled_at", "day"),)),
)

REJECTED_INFORMATION = TableSpec(
    "rejected_information", {"poll_id": "bigint", "fault": "string"}, key=("poll_id",)
)

REJECTED_ARCHIVES = TableSpec(
    "rejected_archives",
    {"archive_id": "bigint", "yyyymm": "string", "members": "int", "reason": "string"},
    key=("archive_id",),
)

REJECTED_FILES = TableSpec(
    "rejected_files", {"path": "string", "reason": "string"}, key=("path",)
)

REJECTED_RIDES = TableSpec(
    "rejected_rides",
    {"origin": "string", "row_no": "bigint", "reason": "string", **RIDE_FIELDS},
    key=("origin", "row_no"),
)

UNPLACED_CODES = TableSpec(
    "unplaced_codes",
    {"short_name": "string", "reason": "string"},
    key=("short_name", "reason"),
)

ARCHIVE_LOADS = TableSpec(
    "archive_loads",
    {
        "loader": "string",
        "archive_id": "bigint",
        "yyyymm": "string",
        "not_null_rows": "bigint",
        "duplicate_rows": "bigint",
        "foreign_key_rows": "bigint",
        "inserted_rows": "bigint",
    },
    key=("loader", "archive_id"),
)

# Stations that replaced a placeholder, and later conflicting claims that were rejected.
STATION_MERGES = TableSpec(
    "station_merges",
    {**STATIONS.columns, "replaced_id": "string", "poll_id": "bigint"},
    key=("station_id",),
)
LOST_CLAIMS = TableSpec(
    "lost_claims",
    {
        "short_name": "string",
        "station_id": "string",
        "poll_id": "bigint",
        "reason": "string",
    },
    key=("short_name", "station_id"),
)

# Tables maintained by streaming jobs

STATUS_BOARD = TableSpec(
    "status_board", {**SNAPSHOTS.columns, "reports": "bigint"}, key=("station_id",)
)

SNAPSHOT_FEATURES = TableSpec(
    "snapshot_features",
    {
        "station_id": "string",
        "ts": "timestamp",
        "hour": "int",
        "day_of_week": "int",
        "occupancy_ratio": "double",
        "rate_of_change": "bigint",
        "hist_avg_hour_dow": "double",
        "deviation_from_hist_avg": "double",
    },
    key=("station_id", "ts"),
    partitions=Partitioning((week_of("ts", "week"),)),
)

STOCK_HISTORY = TableSpec(
    "stock_history",
    {
        "station_id": "string",
        "week_hour": "int",
        "reports": "bigint",
        "total_bikes": "bigint",
        "last_ts": "timestamp",
        "last_bikes": "bigint",
    },
    key=("station_id", "week_hour"),
    partitions=Partitioning(own={"week_hour": "int"}),
    provenance={"batch": "string"},
)

# The tables from which all others can be rebuilt; a new warehouse is initialized from these.
BASE_TABLES = (
    STATIONS,
    SNAPSHOTS,
    TRIPS,
    INGESTED_TRIP_MONTHS,
    PREDICTIONS,
    ANOMALY_FLAGS,
    STATION_CLUSTERS,
    MODEL_RUNS,
)
DERIVED_TABLES = (CODE_OWNERS, HOURLY_DEMAND, SEASONAL_TOTALS, SUMMED_WEEKDAYS)
STREAM_TABLES = (STATUS_BOARD, SNAPSHOT_FEATURES, STOCK_HISTORY)
LOG_TABLES = (POLL_LOG, ARCHIVE_LOADS, STATION_MERGES)
QUARANTINE_TABLES = (
    REJECTED_INFORMATION,
    REJECTED_ARCHIVES,
    REJECTED_FILES,
    REJECTED_RIDES,
    UNPLACED_CODES,
    LOST_CLAIMS,
)

STORED_TABLES = {
    spec.name: spec
    for spec in (
        *BASE_TABLES,
        *DERIVED_TABLES,
        *STREAM_TABLES,
        *LOG_TABLES,
        *QUARANTINE_TABLES,
    )
}
