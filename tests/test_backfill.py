"""Tests for the ride backfill, using handwritten cases and a row-by-row reference implementation."""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections import Counter
from dataclasses import dataclass, replace
from datetime import date

import pyarrow.parquet as pq
import pytest

from spokeflow.periods import MonthRange
from spokeflow.plans import backfill
from spokeflow.plans.hourly import rebuild_hourly
from spokeflow.schemas import (
    ARCHIVE_LOADS,
    HOURLY_DEMAND,
    INGESTED_TRIP_MONTHS,
    REJECTED_ARCHIVES,
    REJECTED_RIDES,
    RIDE_FIELDS,
    STATIONS,
    TRIP_ARCHIVES,
    TRIP_ROWS,
    TRIPS,
    UNPLACED_CODES,
)
from tests.building import LONG_AGO, NOW, at, insert_rows, make_df, make_ride, station
from tests.comparing import assert_rows, collect_rows

MAY = "2025-05-10 08:00:00"


def assert_fully_loaded(warehouse):
    assert_rows(
        warehouse.read(INGESTED_TRIP_MONTHS),
        [("202503", 0, NOW), ("202504", 0, LONG_AGO), ("202505", 5, NOW)],
    )
    destinations = collect_rows(warehouse.read(TRIPS), "ride_id", "end_station_id")
    assert destinations == [("edge", "1"), ("stored", None), ("twice", "2.10")]
    assert collect_rows(warehouse.read(STATIONS), "station_id") == [
        ("a",),
        ("legacy:2.1",),
        ("legacy:2.10",),
    ]
    assert_rows(
        warehouse.read(HOURLY_DEMAND),
        [
            ("a", date(2025, 2, 1), 9, 1, 0, 1),
            ("a", date(2025, 5, 10), 8, 1, 0, 1),
            ("a", date(2025, 5, 31), 23, 1, 0, 1),
            ("legacy:2.10", date(2025, 5, 10), 8, 0, 1, -1),
        ],
    )
    assert_rows(warehouse.read(REJECTED_ARCHIVES), [(7, "202501", 0, "unreadable")])
    quarantined_rows = collect_rows(
        warehouse.read(REJECTED_RIDES), "origin", "row_no", "reason"
    )
    assert quarantined_rows == [("202505/1/z.csv", 2, "no ride_id")]


def test_validate_and_load_reports_all_record_outcomes_and_unresolved_codes(
    spark, warehouse, stop_before
):
    insert_rows(warehouse, STATIONS, [station("a", "1"), station("legacy:taken", "2")])
    insert_rows(warehouse, TRIPS, [make_ride("stored", "faulty", None, NOW)])
    cases = [
        (make_ride("r", "1", None, NOW) | {"ended_at": None}, "not_null"),
        (make_ride("r", "1", "unnamed", NOW), "foreign_key"),
        (make_ride("r", "new", None, NOW, start_station_name="New"), "inserted"),
        (make_ride("r", "unnamed", None, NOW), "duplicate"),
        (make_ride("stored", "1", "1", NOW), "duplicate"),
        (make_ride("R", None, "taken", NOW, end_station_name="Taken"), "foreign_key"),
    ]
    rows = [
        row | {"yyyymm": "202506", "file_name": "a.csv", "row_no": i}
        for i, (row, _) in enumerate(cases)
    ]
    with stop_before(TRIPS):
        backfill.validate_and_load(warehouse, make_df(spark, TRIP_ROWS, rows), NOW)
    outcomes_df = backfill.validate_and_load(
        warehouse, make_df(spark, TRIP_ROWS, rows * 2), NOW
    )
    assert collect_rows(outcomes_df, "row_no", "outcome") == [
        (i, outcome) for i, (_, outcome) in enumerate(cases)
    ]
    assert (
        backfill.validate_and_load(warehouse, make_df(spark, TRIP_ROWS, rows), NOW)
        .filter("outcome = 'inserted'")
        .isEmpty()
    )

    assert collect_rows(warehouse.read(TRIPS), "ride_id", "start_station_id") == [
        ("r", "new"),
        ("stored", "faulty"),
    ]
    assert collect_rows(warehouse.read(STATIONS), "short_name") == [
        ("1",),
        ("2",),
        ("new",),
    ]
    assert_rows(
        warehouse.read(UNPLACED_CODES),
        [("taken", "id taken"), ("unnamed", "never named")],
    )
    quarantined_rows = collect_rows(warehouse.read(REJECTED_RIDES), "row_no", "reason")
    assert quarantined_rows == [(0, "not_null"), (1, "foreign_key"), (5, "foreign_key")]


def test_month_arithmetic_crosses_years():
    assert MonthRange.before(at("2026-03-15"), 3).labels == [
        "202512",
        "202601",
        "202602",
    ]
    assert MonthRange.before(at("2026-03-15"), 0).labels == []
    december = MonthRange.spanning(["202512"])
    assert (december.start, december.end) == (at("2025-12-01"), at("2026-01-01"))


@dataclass
class ReferenceBackfill:
    """Reference implementation that merges a network's archived trips one record at a time."""

    verdicts: list[tuple]
    records: list[dict]
    ledger: dict[str, int]
    codes: dict[str, str]
    trips: dict[str, dict]

    def is_missing(self, month):
        return "202406" <= month <= "202505" and month not in self.ledger

    def new_rides(self, records):
        rides = {}
        for record in records:
            is_complete = all(
                record[name] for name in ("ride_id", "started_at", "ended_at")
            )
            if is_complete and record["ride_id"] not in self.trips:
                rides.setdefault(record["ride_id"], record)
        return list(rides.values())

    def backfilled(self):
        """Return the loaded records, all rides, new placeholder stations, and hourly departure and arrival counts."""
        rejected = {month for _, month, _, passed, _ in self.verdicts if not passed}
        loaded = [
            row
            for row in self.records
            if self.is_missing(row["yyyymm"]) and row["yyyymm"] not in rejected
        ]
        loaded.sort(key=lambda record: record["yyyymm"])
        named_codes = {
            row["start_station_id"] for row in loaded if row["start_station_name"]
        }
        named_codes |= {
            row["end_station_id"] for row in loaded if row["end_station_name"]
        }
        placeholders = {
            code: f"legacy:{code}" for code in named_codes - {None, *self.codes}
        }
        all_rides = [*self.trips.values(), *self.new_rides(loaded)]
        return (
            loaded,
            all_rides,
            placeholders,
            reference_hourly_rows(all_rides, self.codes | placeholders),
        )


def reference_hourly_rows(trips, codes):
    def count_by_station_hour(code_col, ts_col):
        return Counter(
            (codes[row[code_col]], row[ts_col].date(), row[ts_col].hour)
            for row in trips
            if row[code_col] in codes
        )

    departures = count_by_station_hour("start_station_id", "started_at")
    arrivals = count_by_station_hour("end_station_id", "ended_at")
    return [
        (*key, departures[key], arrivals[key], departures[key] - arrivals[key])
        for key in departures | arrivals
    ]


def try_cast(text, data_type):
    try:
        return (
            {"string": str, "double": float, "timestamp": at}[data_type](text)
            if text
            else None
        )
    except ValueError:
        return None


def read_archive_members(content):
    try:
        with zipfile.ZipFile(io.BytesIO(content or b"")) as archive:
            names = sorted(
                name
                for name in archive.namelist()
                if name[-4:].lower() == ".csv" and "__MACOSX" not in name
            )
            texts = {name: archive.read(name).decode() for name in names}
    except zipfile.BadZipFile:
        return {}, "unreadable"
    if any(
        text.splitlines()[0].split(",") != list(RIDE_FIELDS) for text in texts.values()
    ):
        return texts, "unexpected columns"
    return texts, None if texts else "no CSV entries"


@pytest.fixture(scope="module")
def model(folder):
    def read_rows(spec):
        return pq.read_table(f"{folder}/{spec.name}.parquet").to_pylist()

    validations, records = [], []
    for row in sorted(read_rows(TRIP_ARCHIVES), key=lambda row: row["archive_id"]):
        if not re.fullmatch(r"[0-9]{6}-tripdata\.zip", row["object_key"]):
            continue
        texts, reason = read_archive_members(row["content"])
        validations.append(
            (
                row["archive_id"],
                row["object_key"][:6],
                len(texts),
                reason is None,
                reason,
            )
        )
        for member, text in texts.items() if reason is None else ():
            for row_no, fields in enumerate(csv.DictReader(io.StringIO(text)), 1):
                lineage = {
                    "archive_id": row["archive_id"],
                    "member": member,
                    "row_no": row_no,
                    "yyyymm": validations[-1][1],
                }
                records.append(
                    lineage
                    | {
                        name: try_cast(fields[name], data_type)
                        for name, data_type in RIDE_FIELDS.items()
                    }
                )
    return ReferenceBackfill(
        validations,
        records,
        ledger={
            row["yyyymm"]: row["row_count"] for row in read_rows(INGESTED_TRIP_MONTHS)
        },
        codes={
            row["short_name"]: row["station_id"]
            for row in read_rows(STATIONS)
            if row["short_name"] is not None
        },
        trips={row["ride_id"]: row for row in read_rows(TRIPS)},
    )


def is_in_loaded_range(loaded, day):
    return loaded[0]["yyyymm"] <= f"{day:%Y%m}" <= loaded[-1]["yyyymm"]
