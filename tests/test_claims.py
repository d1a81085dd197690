"""Tests for first-come, first-served conflict resolution against a sequential reference, using synthetic data."""

from __future__ import annotations

import random

import pytest

from spokeflow.operators import claims, components, gates
from spokeflow.schemas import FEED_POLLS, STATIONS
from spokeflow.sources import feeds
from tests.building import make_df, make_station_entry, make_poll
from tests.comparing import collect_rows


def reference_rejected_requests(requests):
    owners, rejected = {}, []
    for request_id, request in enumerate(requests):
        if any(
            owners.get(resource, owner) != owner for resource, owner in request.items()
        ):
            rejected.append((request_id,))
        else:
            owners |= request
    return rejected


def collect_rejected_requests(spark, requests):
    rows = [
        (request_id, *claim)
        for request_id, request in enumerate(requests)
        for claim in request.items()
    ]
    return collect_rows(
        claims.outrun(
            spark.createDataFrame(rows, "request bigint, thing string, holder string")
        )
    )


def test_long_chain_of_conflicting_polls_resolves_in_few_steps(spark, monkeypatch):
    steps = []
    for module, name in ((claims, "stage"), (components, "settle")):
        monkeypatch.setattr(
            module,
            name,
            lambda df, original=getattr(module, name): steps.append(1) or original(df),
        )
    requests = [
        {f"code {n}": f"left {n}", f"code {n + 1}": f"right {n}"} for n in range(1000)
    ]
    polls = [
        make_poll(
            n, [make_station_entry(owner, code) for code, owner in request.items()]
        )
        for n, request in enumerate(requests)
    ]
    errors_df = gates.find_information_errors(
        feeds.parse_polls(make_df(spark, FEED_POLLS, polls)),
        make_df(spark, STATIONS, []),
    )
    assert (
        collect_rows(errors_df, "poll_id")
        == reference_rejected_requests(requests)
        == [(n,) for n in range(1, 1000, 2)]
    )
    assert len(steps) <= 8


@pytest.mark.parametrize("things", [40, 600])
def test_overlapping_and_duplicate_requests_match_sequential_reference(spark, things):
    rng = random.Random(things)
    request_pool = [
        {str(resource): rng.choice("ab") for resource in rng.sample(range(things), 3)}
        for _ in range(300)
    ]
    requests = rng.choices(request_pool, k=900)
    assert collect_rejected_requests(spark, requests) == reference_rejected_requests(
        requests
    )


def test_conflicts_on_single_hot_key_skip_grouped_resolution(spark, monkeypatch):
    monkeypatch.delattr(claims, "_outrun_by_group")
    requests = [{"hot": f"station {n % 997}"} for n in range(3000)]
    assert collect_rejected_requests(spark, requests) == reference_rejected_requests(
        requests
    )
