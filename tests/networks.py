"""Two complete synthetic station networks: one with edge cases and one with known usage patterns."""

from __future__ import annotations

import json
import random
from datetime import timedelta

from spokeflow import schemas
from spokeflow.queries import DEFAULT_STATION
from spokeflow.schemas import TableSpec
from tests.building import (
    DAY,
    HOUR,
    MINUTE,
    NOW,
    at,
    make_station_entry,
    make_poll,
    make_record,
    report,
    make_ride,
    make_snapshot,
    station,
)

Tables = dict[TableSpec, list[dict]]

# Includes codes that collide when cast to numbers or when case or whitespace is ignored.
CODES = ["1.1", "1.10", "1.1 ", "a", "A", "", "7", "8", "9", "10", "11"]

# IDs that differ only in case, whitespace or Unicode form, or that sort differently in UTF-16 than by code point.
IDS = [
    *("s0", "S0", "s0 "),
    *(
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
        "\N{FULLWIDTH TILDE}",
        "\N{BICYCLE}",
    ),
    *("9007199254740993", "s8", "s9", DEFAULT_STATION),
]
VERSIONS = ["20250601T000000Z", "20250602T000000Z", "20250603T000000Z"]
LABELS = ["commuter hub", "leisure / weekend", "Commuter Hub"]


def make_patterned_network() -> Tables:
    """Build commuter and leisure stations with distinct demand peaks, injecting one stockout and one overflow."""
    rng = random.Random(2)
    station_kinds = {
        f"{kind}{i}": kind for kind in ("commuter", "leisure") for i in range(5)
    }
    trips, snapshots = [], []
    for name, kind in station_kinds.items():
        for hour in range(24 * 21):
            start = at("2025-05-05") + hour * HOUR
            is_weekend = start.weekday() >= 5
            is_peak = (kind == "commuter" and not is_weekend and start.hour == 8) or (
                kind == "leisure" and is_weekend and start.hour == 15
            )
            ride_count = (
                rng.randrange(9, 12) if is_peak else rng.choice([0, 0, 1, 1, 2])
            )
            duration_minutes = 10 if kind == "commuter" else 40
            trips += [
                make_ride(f"{name}-{hour}-{i}", name, None, start, duration_minutes)
                for i in range(ride_count)
            ]
        for step in range(600):
            injected_bikes = {("commuter0", 7): 0, ("leisure0", 11): 20}.get(
                (name, step)
            )
            bikes = rng.randrange(9, 12) if injected_bikes is None else injected_bikes
            snapshots.append(make_snapshot(name, NOW - 15 * step * MINUTE, bikes))
    stations = [station(name, name) for name in station_kinds] + [
        station("new"),
        station("unsized", capacity=None),
    ]
    return {
        schemas.STATIONS: stations,
        schemas.TRIPS: trips,
        schemas.SNAPSHOTS: snapshots,
    }


def _skewed_choice(rng: random.Random, values: list):
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _make_edge_case_ride(rng: random.Random, ride_id: str | None) -> dict:
    codes = [*CODES, None, "unknown", "unnamed"]
    start = at("2025-02-27") + rng.randrange(0, 96 * 24 * 60, 10) * MINUTE
    start += timedelta(microseconds=rng.choice([0, -1]))
    endpoint_codes = _skewed_choice(rng, codes), _skewed_choice(rng, codes)
    return make_ride(
        ride_id, *endpoint_codes, start, minutes=rng.choice([-5, 0, 0.01, 10, 50, 2880])
    )


def _make_edge_case_trip_rows(rng: random.Random) -> list[dict]:
    rows = []
    for month in ("202503", "202505"):
        for file_name in ("part_10.csv", "part_9.csv"):
            for row_no in range(1, 60):
                row = _make_edge_case_ride(
                    rng,
                    _skewed_choice(
                        rng, ["hot", None, "", *[f"r{n}" for n in range(3_950, 4_050)]]
                    ),
                )
                for side in ("start", "end"):
                    can_have_name = row[f"{side}_station_id"] != "unnamed"
                    row[f"{side}_station_name"] = (
                        rng.choice([None, f"{side} {row_no}"])
                        if can_have_name
                        else None
                    )
                row[rng.choice(["started_at", "ended_at", *["member_casual"] * 10])] = (
                    None
                )
                rows.append(
                    row | {"yyyymm": month, "file_name": file_name, "row_no": row_no}
                )
    return rows + rng.sample(rows, 30)


def _make_edge_case_snapshots(rng: random.Random) -> list[dict]:
    bound = 20 * MINUTE
    offsets = [
        0 * MINUTE,
        5 * MINUTE,
        -5 * MINUTE,
        bound,
        -bound,
        bound + timedelta(microseconds=1),
        30 * MINUTE,
    ]
    rows = {}
    for _ in range(1_500):
        hour = (
            at("2025-06-04 13:00")
            - rng.choice([0, 0, 1, 7, 8, 14, 30, 31]) * DAY
            + rng.randrange(4) * HOUR
        )
        key = _skewed_choice(rng, [*IDS[:-1], "stray"]), hour + rng.choice(offsets)
        rows[key] = make_snapshot(*key, rng.randrange(30))
    return list(rows.values())


def _make_edge_case_polls(rng: random.Random) -> list[dict]:
    known_entries = [
        make_station_entry(station_id, code) for station_id, code in zip(IDS, CODES)
    ]
    new_entries = [
        make_station_entry("opened", "new"),
        make_station_entry(9007199254740993, capacity=None),
        make_station_entry("s9", "moved"),
    ]
    invalid_entries = [
        make_station_entry("thief", "7"),
        make_station_entry("twin", "new"),
        make_station_entry(None),
        make_station_entry("s8", name=None),
    ]
    invalid_reports = [
        report(""),
        report(None),
        report("s8", -1),
        report("s8", 491),
        report("never listed"),
    ]
    invalid_payloads = [
        None,
        "",
        "<html>",
        '{"data": {"stations": [{"station_id": "s8"}',
        '{"data": {}}',
        [],
    ]
    discovery = {
        "data": {
            "nl": {"feeds": [{"name": "a", "url": "1"}, {"url": "2"}, {"name": "a"}]},
            "en": {},
        }
    }
    polls = []
    for poll_id in range(60):
        information = rng.choices(known_entries + new_entries * (poll_id > 15), k=4)
        information += rng.sample(invalid_entries, poll_id % 7 == 3)
        timestamps = [NOW + rng.randrange(-6, 6) * 5 * MINUTE for _ in range(4)]
        status = [
            report(rng.choice([*IDS, "opened"]), rng.randrange(20), ts, is_renting=1)
            for ts in timestamps
        ]
        status += [
            report("s8", None, last_reported=0),
            *rng.sample(invalid_reports, 2 * (poll_id % 9 == 4)),
        ]
        polls.append(
            make_poll(
                poll_id,
                rng.choice(invalid_payloads) if poll_id % 11 == 5 else information,
                rng.choice(invalid_payloads) if poll_id % 13 == 6 else status,
                polled_at=NOW + rng.randrange(12) * 10 * MINUTE,
                discovery_json=json.dumps(discovery) if poll_id % 2 else "{",
            )
        )
    return polls + polls[::6]


def _make_edge_case_results(rng: random.Random) -> Tables:
    def sample_keys(keys: list) -> list:
        return [key for key in keys if rng.random() < 0.7]

    station_versions = [
        (station_id, version) for station_id in [*IDS, "stray"] for version in VERSIONS
    ]
    written_at = dict(zip(VERSIONS, [NOW, NOW, NOW - DAY]))
    target_times = [at("2025-04-01") + hour * HOUR for hour in range(60)]
    target_times += [NOW, at("2025-06-04 15:00"), at("2025-06-04 16:00")]
    risk_events = [
        (ts, risk)
        for ts in (NOW - 9 * DAY, NOW - DAY, NOW)
        for risk in ("stockout", "overflow")
    ]
    return {
        schemas.PREDICTIONS: [
            make_record(
                schemas.PREDICTIONS,
                station_id,
                target_ts,
                rng.uniform(-2, 2),
                version,
                written_at[version],
            )
            for station_id, version in sample_keys(station_versions)
            for target_ts in sample_keys(target_times)
        ],
        schemas.ANOMALY_FLAGS: [
            make_record(
                schemas.ANOMALY_FLAGS,
                station_id,
                ts,
                risk,
                rng.choice([-1, 0.5, 0.5, 2]),
                version,
            )
            for station_id, version in station_versions
            for ts, risk in sample_keys(sample_keys(risk_events))
            if ts <= written_at[version]
        ],
        schemas.STATION_CLUSTERS: [
            make_record(
                schemas.STATION_CLUSTERS,
                station_id,
                10**cluster,
                LABELS[cluster],
                version,
                written_at[version],
            )
            for station_id, version in sample_keys(station_versions)
            for cluster in [rng.randrange(3)]
        ],
        schemas.MODEL_RUNS: [
            make_record(
                schemas.MODEL_RUNS,
                model,
                NOW - 10 * runs_ago * HOUR,
                metric,
                rng.random(),
                None,
            )
            for model in ("demand_forecast", "clustering", "Clustering")
            for metric in ("mae", "MAE", "silhouette_score")
            for runs_ago in sample_keys(list(range(6)))
        ],
    }
