"""Builders for small test input tables. All stations, rides, polls and archives are synthetic."""

from __future__ import annotations

import io
import json
import zipfile
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from spokeflow import schemas
from spokeflow.queries import DEFAULT_AS_OF
from spokeflow.schemas import TableSpec
from spokeflow.storage.warehouse import Warehouse

NOW = DEFAULT_AS_OF
LONG_AGO = datetime(2020, 1, 1, tzinfo=timezone.utc)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

INPUT_TABLES = (
    schemas.FEED_POLLS,
    schemas.TRIP_ARCHIVES,
    schemas.TRIP_ROWS,
    *schemas.BASE_TABLES,
)

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

Rows = Iterable[Mapping]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(spec: TableSpec, rows: Rows) -> pa.Table:
    """Build an Arrow table with the schema of ``spec``, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: Rows) -> DataFrame:
    """Build a DataFrame with the schema of ``spec``."""
    return spark.createDataFrame(make_arrow_table(spec, rows))


def insert_rows(warehouse: Warehouse, spec: TableSpec, rows: Rows) -> None:
    """Append rows to a warehouse table."""
    warehouse.table(spec).append(make_df(warehouse.spark, spec, rows).coalesce(1))


def write_tables(folder: Path, tables: Mapping[TableSpec, Rows]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for spec in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(spec, tables.get(spec, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def make_record(spec: TableSpec, *values) -> dict:
    """Build a row from values given in column order."""
    return dict(zip(spec.columns, values, strict=True))


def station(station_id: str, short_name: str | None = None, **fields) -> dict:
    """Build a row for the stations table."""
    row = {
        "station_id": station_id,
        "short_name": short_name,
        "name": f"Dock {station_id}",
        "capacity": 20,
    }
    return (
        row
        | {"lat": 40.7, "lon": -73.9, "first_seen": LONG_AGO, "last_seen": LONG_AGO}
        | fields
    )


def make_ride(
    ride_id: str | None,
    start: str | None,
    end: str | None,
    started_at: datetime,
    minutes=10.0,
    **fields,
) -> dict:
    """Build a row for the trips table."""
    timestamps = {"started_at": started_at, "ended_at": started_at + minutes * MINUTE}
    return {
        "ride_id": ride_id,
        "start_station_id": start,
        "end_station_id": end,
        **timestamps,
        **fields,
    }


def make_snapshot(station_id: str, ts: datetime, num_bikes: int) -> dict:
    """Build a row for the snapshots table."""
    availability = {
        "num_bikes_available": num_bikes,
        "num_docks_available": 20 - num_bikes,
    }
    return {
        "station_id": station_id,
        "ts": ts,
        **availability,
        "is_renting": True,
        "is_returning": num_bikes % 2 == 0,
    }


def make_hourly_row(station_id: str, ts: datetime, net_flow: int) -> dict:
    """Build a row for the hourly demand table."""
    counts = {
        "departures": max(net_flow, 0),
        "arrivals": max(-net_flow, 0),
        "net_flow": net_flow,
    }
    return {"station_id": station_id, "date": ts.date(), "hour": ts.hour, **counts}


def make_station_entry(
    station_id: str | int | None, short_name: str | None = None, **fields
) -> dict:
    """Build an entry for a station information payload."""
    return {
        "station_id": station_id,
        "short_name": short_name,
        "name": f"Dock {station_id}",
        "capacity": 20,
        **fields,
    }


def report(
    station_id: str | int | None,
    num_bikes: int | None = 5,
    ts: datetime = NOW,
    **fields,
) -> dict:
    """Build an entry for a station status payload."""
    availability = {"num_bikes_available": num_bikes, "num_docks_available": 10}
    return {
        "station_id": station_id,
        **availability,
        "last_reported": int(ts.timestamp()),
        **fields,
    }


def make_poll(
    poll_id: int,
    information: list | str | None = None,
    status: list | str | None = None,
    **fields,
) -> dict:
    """Build a feed poll. Entry lists are serialized as JSON payloads; strings are passed through unchanged."""

    def to_payload(entries: list | str | None) -> str | None:
        return (
            json.dumps({"ttl": 60, "data": {"stations": entries}})
            if isinstance(entries, list)
            else entries
        )

    payloads = {
        "information_json": to_payload(information),
        "status_json": to_payload(status),
    }
    return {
        "poll_id": poll_id,
        "feed_name": "north",
        "polled_at": NOW,
        **payloads,
        **fields,
    }


def make_csv_line(
    ride_id: str, start: str, end: str, started_at: str, ended_at: str | None = None
) -> str:
    """Build a CSV line for a ride export, deriving station names from their codes."""
    ended_at = started_at if ended_at is None else ended_at
    return f"{ride_id},classic,{started_at},{ended_at},Stop {start},{start},Stop {end},{end},1.5,2.5,3.5,4.5,member"


def make_zip(
    members: Mapping[str, str], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a zip archive in memory and return its bytes."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as zip_file:
        for path, text in members.items():
            zip_file.writestr(path, text)
    return buffer.getvalue()


def make_archive(
    archive_id: int, yyyymm: str, content: Mapping[str, str] | bytes | None
) -> dict:
    """Build a monthly archive row from zip members or raw bytes."""
    content = make_zip(content) if isinstance(content, Mapping) else content
    return {
        "archive_id": archive_id,
        "object_key": f"{yyyymm}-tripdata.zip",
        "content": content,
    }
