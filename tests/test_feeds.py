"""Tests for parsing and validating feed polls. The malformed documents are synthetic."""

from __future__ import annotations

import json

from spokeflow.operators import gates
from spokeflow.schemas import FEED_POLLS, STATIONS
from spokeflow.sources import feeds
from tests.building import (
    NOW,
    at,
    make_df,
    make_station_entry,
    make_poll,
    report,
    station,
)
from tests.comparing import assert_rows, collect_rows

VALID_DOCUMENT = '{"data": {"stations": [{"station_id": "a", "name": "A"}]}}'
MALFORMED_DOCUMENTS = [
    None,
    "",
    "null",
    "<html>busy</html>",
    VALID_DOCUMENT[:-1],
    VALID_DOCUMENT[:-3] + ', {"station',
    VALID_DOCUMENT + " trailing",
    VALID_DOCUMENT + "}",
    VALID_DOCUMENT + VALID_DOCUMENT,
    VALID_DOCUMENT.replace('"', "'"),
    f"[{VALID_DOCUMENT}]",
    '{"data": {}}',
    '{"data": {"stations": null}}',
]


def make_parsed_polls(spark, polls):
    return feeds.parse_polls(make_df(spark, FEED_POLLS, polls))


def collect_reasons(validation_df):
    return [reason for _, reason in collect_rows(validation_df, "poll_id", "reason")]


def make_language_block(url):
    return {"feeds": [{"name": "station_status", "url": url}]}


def make_catalog(spark, payloads, language="en"):
    polls = [
        make_poll(poll_id, discovery_json=json.dumps({"data": data}))
        for poll_id, data in enumerate(payloads)
    ]
    return feeds.feed_catalog(make_df(spark, FEED_POLLS, polls * 2), language)


def test_catalog_uses_requested_language(spark):
    assert collect_rows(
        make_catalog(
            spark,
            [
                {
                    "en": make_language_block("english"),
                    "fr": make_language_block("french"),
                }
            ],
            "fr",
        ),
        "url",
    ) == [("french",)]


def test_catalog_falls_back_to_first_language_in_document_order(spark):
    other_languages = {
        "sv": make_language_block("first"),
        "de": make_language_block("second"),
        "version": 2,
    }
    documents = [
        other_languages,
        other_languages | {"en": None},
        other_languages | {"en": {}},
        other_languages | {"EN": make_language_block("wrong case")},
    ]
    assert collect_rows(make_catalog(spark, documents), "poll_id", "url") == [
        (poll_id, "first") for poll_id in range(4)
    ]


def test_catalog_does_not_fall_back_from_non_empty_language_block(spark):
    documents = [
        {"sv": make_language_block("first"), "en": block}
        for block in ({"feeds": []}, {"note": 1}, {"feeds": None})
    ]
    assert make_catalog(spark, [*documents, {}]).isEmpty()


def test_catalog_keeps_last_url_per_name_and_skips_unnamed_feeds(spark):
    entries = [
        {"name": "a", "url": "old"},
        {"url": "unnamed"},
        {"name": "A", "url": "other"},
    ]
    entries += [{"name": "a", "url": "new"}]
    assert_rows(
        make_catalog(spark, [{"en": {"feeds": entries}}]),
        [(0, "a", "new"), (0, "A", "other")],
    )


def test_station_information_preserves_ids_and_codes_as_strings(spark):
    entries = [
        make_station_entry(
            3100000193276575317, "1000.10", lat=40, lon=-73.9, kiosk=True
        )
    ]
    entries += [{"station_id": "b", "name": " B "}]
    assert_rows(
        feeds.extract_station_information(
            make_parsed_polls(spark, [make_poll(1, entries)])
        ),
        [
            (
                1,
                1,
                NOW,
                "3100000193276575317",
                "1000.10",
                "Dock 3100000193276575317",
                40.0,
                -73.9,
                20,
            ),
            (1, 2, NOW, "b", None, " B ", None, None, None),
        ],
    )


def test_station_information_is_dropped_if_any_entry_has_no_name(spark):
    assert feeds.extract_station_information(
        make_parsed_polls(
            spark,
            [
                make_poll(
                    1, [make_station_entry("a"), make_station_entry("b", name=None)]
                )
            ],
        )
    ).isEmpty()


def test_station_status_applies_feed_defaults(spark):
    entries = [
        report(7, 5, is_renting=1, is_returning=0, last_reported=1_700_000_000),
        report("a", None, is_renting=True, is_returning=None, last_reported=0),
        report("b", last_reported=2**62),
        {},
    ]
    assert_rows(
        feeds.station_status(make_parsed_polls(spark, [make_poll(1, status=entries)])),
        [
            (1, 1, "7", at("2023-11-14 22:13:20"), 5, 10, True, False),
            (1, 2, "a", NOW, 0, 10, True, False),
            (1, 3, "b", NOW, 5, 10, False, False),
            (1, 4, None, NOW, 0, 0, False, False),
        ],
    )


def test_numeric_fields_are_cast_from_ints_floats_and_strings(spark):
    station_entries = [
        make_station_entry("a", lat="40.7", lon=-73, capacity=20.0),
        make_station_entry("b", capacity="7"),
    ]
    status_entries = [
        report("a", 5.0, num_docks_available="10", last_reported=1_700_000_000.25),
        report(
            "b",
            "5.0",
            num_docks_available=1e1,
            last_reported="1700000000",
            is_renting=1.0,
        ),
        report("c", 5.9, last_reported=0.0),
    ]
    polls = make_parsed_polls(spark, [make_poll(1, station_entries, status_entries)])
    assert collect_rows(
        feeds.extract_station_information(polls), "lat", "lon", "capacity"
    ) == [(None, None, 7), (40.7, -73, 20)]
    assert_rows(
        feeds.station_status(polls).drop("poll_id", "position", "is_returning"),
        [
            ("a", at("2023-11-14 22:13:20.250"), 5, 10, False),
            ("b", at("2023-11-14 22:13:20"), 5, 10, True),
            ("c", NOW, 5, 10, False),
        ],
    )
    invalid_polls = [
        make_poll(poll_id, status=[report("a", bikes)])
        for poll_id, bikes in enumerate(["-1", 491.0, "many", "NaN"])
    ]
    assert collect_reasons(
        gates.validate_status(make_parsed_polls(spark, invalid_polls))
    ) == ["negative", "implausibly large", *["unreadable"] * 2]


def test_large_indented_documents_are_fully_parsed(spark):
    entries = [report(10**18 + i, is_renting=True, note="é" * 50) for i in range(3_000)]
    document = json.dumps({"data": {"stations": entries}}, indent=2, ensure_ascii=False)
    status_df = feeds.station_status(
        make_parsed_polls(spark, [make_poll(1, status=f"\n {document}\n")])
    )
    assert collect_rows(status_df, "station_id", "is_renting") == [
        (str(10**18 + i), True) for i in range(3_000)
    ]


def test_reads_polls_from_download_folder(spark, tmp_path):
    epoch_seconds = int(NOW.timestamp())
    for path in (
        f"{epoch_seconds}/station_status.json",
        f"{epoch_seconds}/system_alerts.json",
        "notes/station_status.json",
    ):
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_text(f"\n{path}\n")
    expected = (
        epoch_seconds,
        "north",
        NOW,
        None,
        None,
        f"\n{epoch_seconds}/station_status.json\n",
    )
    assert_rows(feeds.read_poll_folder(spark, str(tmp_path), "north"), [expected])


def test_malformed_documents_yield_no_rows_and_fail_both_validations(spark):
    polls = make_parsed_polls(
        spark,
        [
            make_poll(poll_id, text, text)
            for poll_id, text in enumerate(MALFORMED_DOCUMENTS)
        ],
    )
    expected = [
        (poll_id, 0, False, "unreadable") for poll_id in range(len(MALFORMED_DOCUMENTS))
    ]
    assert (
        feeds.extract_station_information(polls).isEmpty()
        and feeds.station_status(polls).isEmpty()
    )
    assert_rows(gates.validate_status(polls), expected)
    assert_rows(
        gates.validate_information(polls, make_df(spark, STATIONS, [])), expected
    )


def test_validate_status_reports_first_error_of_first_invalid_entry(spark):
    cases = [
        ([], "zero rows"),
        ([report("a"), report("", -1)], "empty id"),
        ([report(None)], "empty id"),
        ([report(" ")], None),
        ([report("a", -1, num_docks_available=900), report("")], "negative"),
        ([report("a", 490)], None),
        ([report("a", 491), report("a", -1)], "implausibly large"),
        ([report("a", 2**31 - 1, num_docks_available=2**31 - 1)], "implausibly large"),
    ]
    polls = [
        make_poll(poll_id, status=entries) for poll_id, (entries, _) in enumerate(cases)
    ]
    assert collect_reasons(
        gates.validate_status(make_parsed_polls(spark, polls * 2))
    ) == [reason for _, reason in cases]


def test_validate_information_enforces_unique_short_codes(spark):
    cases = [
        ([], "zero rows"),
        ([make_station_entry("b", "1.10"), make_station_entry(None)], "missing field"),
        ([make_station_entry("b", "1.10")], "code taken"),
        ([make_station_entry("b", "1.1")], None),
        ([make_station_entry("c", "1.1")], "code taken"),
        ([make_station_entry(7, "1.10"), make_station_entry("7", "1.10")], None),
        ([make_station_entry("b", "2"), make_station_entry("c", "2")], "code taken"),
        ([make_station_entry("b"), make_station_entry("c")], None),
        ([make_station_entry("d", "1.1"), make_station_entry("e", "3")], "code taken"),
        (
            [
                make_station_entry("f", "3"),
                make_station_entry("g", "4"),
                make_station_entry("h", "2"),
            ],
            None,
        ),
        ([make_station_entry("i", "4"), make_station_entry("j", "5")], "code taken"),
        ([make_station_entry("k", "5"), make_station_entry("b", "1.1")], None),
    ]
    polls = [make_poll(poll_id, entries) for poll_id, (entries, _) in enumerate(cases)]
    stations_df = make_df(spark, STATIONS, [station("7", "1.10"), station("x")])
    validation_df = gates.validate_information(
        make_parsed_polls(spark, polls * 2), stations_df
    )
    assert collect_reasons(validation_df) == [reason for _, reason in cases]


def test_only_finite_coordinates_are_accepted(spark):
    latitudes = [
        1e300,
        "-1e300",
        5e-324,
        " 40.7 ",
        "1e999",
        "Infinity",
        "NaN",
        "1d",
        "0x1p3",
        "",
    ]
    polls = make_parsed_polls(
        spark,
        [
            make_poll(poll_id, [make_station_entry("a", lat=lat)])
            for poll_id, lat in enumerate(latitudes)
        ],
    )
    assert collect_rows(
        feeds.extract_station_information(polls), "poll_id", "lat"
    ) == list(enumerate([1e300, -1e300, 5e-324, 40.7]))
    assert (
        collect_reasons(gates.validate_information(polls, make_df(spark, STATIONS, [])))
        == [None] * 4 + ["unreadable"] * 6
    )
