"""Tests for conversation repair. All chat turns and their defects are synthetic."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import math
import random
import re
import tracemalloc
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from spokeflow.llm.conversations import repair_conversations
from spokeflow.llm.edit_scripts import (
    STATES,
    EditCosts,
    ConversationEditor,
    Transition,
    ShortestPathPlanner,
)
from tests.comparing import assert_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    deterministic_settings,
    scattered,
    with_conflicting_columns,
)

SPACE = " \t\n\x0b\x0c\r"
KINDS = "suaoSUAx"
COSTS = st.builds(
    EditCosts,
    st.integers(0, 4),
    st.integers(0, 12),
    st.integers(1, 5),
    st.integers(0, 5),
)
SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)


def make_conversations_df(spark, rows):
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    )


def find_min_cost_repair(kinds, costs=EditCosts()):
    """Run a best-first search over full edit scripts, validated by regex. Return (cost, audit, role initials)."""
    queue, visited = [(0, "", "", 0)], set()
    while True:
        cost, audit, initials, pos = heapq.heappop(queue)
        if (pos, initials[-1:]) in visited or not re.fullmatch("s?(ua)*u?", initials):
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(kinds) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, initials
        edits = [(costs.insert, "I", role, 0) for role in "ua"]
        for kind in kinds[pos : pos + 1]:
            penalty = costs.truncated * kind.isupper()
            edits.append((costs.delete, "D", "", 1))
            if kind != "x":
                edits += [
                    (penalty, "K", kind.lower(), 1),
                    *[(penalty + costs.rerole, "R", role, 1) for role in "ua"],
                ]
        for edit_cost, op, role, consumed in edits:
            heapq.heappush(
                queue, (cost + edit_cost, audit + op, initials + role, pos + consumed)
            )


def reference_repair(rows):
    """Repair one conversation in pure Python, returning its metrics, audit and repaired (role, text) pairs."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    defects, seen = [], set()
    for _, role, text in rows:
        stripped = (text or "").strip(SPACE)
        defects.append(
            "b"
            if not stripped
            else (
                "d"
                if (role, text) in seen
                else "t" if stripped[-1] not in ".!?" else ""
            )
        )
        seen.add((role, text))
    initials = [role[0] if role and role[0] in "sua" else "o" for _, role, _ in rows]
    cost, audit, new_initials = find_min_cost_repair(
        [
            {"": i, "t": i.upper()}.get(defect, "x")
            for i, defect in zip(initials, defects)
        ]
    )
    remaining, repaired = iter(rows), []
    for op in audit:
        _, role, text = (None, None, "") if op == "I" else next(remaining)
        if op != "D":
            repaired.append(
                (
                    (
                        role
                        if op == "K"
                        else {"u": "user", "a": "assistant"}[
                            new_initials[len(repaired)]
                        ]
                    ),
                    text,
                )
            )
    turns = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    invalid_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)
    )
    return (
        gaps,
        *map(defects.count, "bdt"),
        invalid_transitions,
        cost,
        audit,
    ), repaired


def reference_results(rows, expected_ids=()):
    """Return the expected report rows and repaired turn rows."""
    rows_by_conv = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, *row in rows:
        rows_by_conv[conv_id].append(row)
    report, turns = [], []
    for conv_id, conv_rows in rows_by_conv.items():
        metrics, repaired = reference_repair(conv_rows)
        report.append(
            (
                conv_id,
                *metrics,
                hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest(),
            )
        )
        turns += [(conv_id, index, *turn) for index, turn in enumerate(repaired)]
    return report, turns


def generate_random_rows(seed, turn_counts):
    rng, rows = random.Random(seed), []
    for conv_id, num_turns in turn_counts.items():
        for pos in range(num_turns):
            role = rng.choice(
                [("user", "assistant")[pos % 2]] * 8
                + ["user", "system", "agent", "tool", "", None]
            )
            text = rng.choice(
                [f"Line {pos}{suffix}" for suffix in (".", "?", "! \n", ".", "")]
                + ["Again.", "é."]
            )
            turn = rng.choice([pos] * 12 + [pos + 1, pos + 3, None])
            rows += [
                (conv_id, turn, role, rng.choice([text] * 40 + EDGE_CASE_TEXTS))
            ] * rng.choice([1] * 12 + [2])
    return rng.sample(rows, len(rows))


@deterministic_settings
@given(st.text(KINDS, max_size=14), st.just(EditCosts()) | COSTS)
def test_edit_script_minimizes_cost_with_lexicographic_tie_break(kinds, costs):
    script = ConversationEditor(costs).script(kinds)
    assert (script.cost, script.audit) == find_min_cost_repair(kinds, costs)[:2]


@deterministic_settings
@given(
    st.lists(st.text(KINDS, min_size=1, max_size=4), min_size=1, max_size=6),
    st.just(EditCosts()) | COSTS,
)
def test_chunked_edit_scripts_match_full_script(chunks, costs):
    editor = ConversationEditor(costs)
    path = editor.chain([editor.crossings(chunk) for chunk in chunks])
    exit_states = [*(step.exit for step in path[:-1]), None]
    audits = [
        editor.script(chunk, step.entry, exit_state).audit
        for chunk, step, exit_state in zip(chunks, path, exit_states)
    ]
    assert "".join(audits) == editor.script("".join(chunks)).audit


def test_planner_walk_uses_sqrt_n_memory():
    planner = ShortestPathPlanner(
        {"k": [[Transition("K", 0, state, None)] for state in STATES]}
    )
    steps = "k" * 90_000
    tracemalloc.start()
    num_steps = sum(1 for _ in planner.walk(steps))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert num_steps == len(steps) and peak_bytes < 200 * math.isqrt(len(steps))


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Is the dock free?"),
        (1, 1, "user", "Is the dock free?"),
        (1, 2, "user", "It is."),
        (1, 5, "user", "And the next"),
        (1, 6, "assistant", " "),
    ]
    repairs = repair_conversations(make_conversations_df(spark, rows))
    digest = hashlib.sha256(
        b"system:Be brief.\nuser:Is the dock free?\nassistant:It is."
    ).hexdigest()
    assert_rows(repairs.report(), [(1, 2, 1, 1, 1, 3, 7, "KKDRDD", digest)])
    expected_turns = [
        ("system", "Be brief.", "K", 0),
        ("user", "Is the dock free?", "K", 1),
        ("assistant", "It is.", "R", 2),
    ]
    assert_rows(
        repairs.turns(),
        [(1, index, *turn) for index, turn in enumerate(expected_turns)],
    )


def test_inserts_missing_assistant_turn_when_delete_cost_is_high(spark):
    repairs = repair_conversations(
        make_conversations_df(spark, [(1, 0, "user", "Hello?")]), EditCosts(delete=9)
    )
    assert_rows(
        repairs.turns(),
        [(1, 0, "user", "Hello?", "K", 0), (1, 1, "assistant", "", "I", None)],
    )


@pytest.mark.parametrize("part_bytes", [1 << 22, 1500, 1])
def test_edge_case_conversations_match_reference_for_any_chunk_size(spark, part_bytes):
    rows = generate_random_rows(
        0, {None: 40, 0: 400, **{conv_id: conv_id % 9 + 1 for conv_id in range(1, 60)}}
    )
    rows += [(60, 3, "user", "Same again.")] * 200 + [
        (61, 0, "user", "word " * 50_000 + "."),
        (61, 1, "user", "So."),
    ]
    turns = with_conflicting_columns(
        make_conversations_df(spark, rows),
        "rows",
        "part",
        "serial",
        "script",
        "repeated",
        "weight",
        "audit",
    )
    expected_report, expected_turns = reference_results(rows, [99])
    with scattered(spark):
        repairs = repair_conversations(turns, part_bytes=part_bytes)
        assert_rows(
            repairs.report(turns.select("conv_id").union(spark.range(99, 100))),
            expected_report,
        )
        assert_rows(repairs.turns().select(*SCHEMA.names), expected_turns)


def test_skewed_conversation_is_split_into_bounded_chunks_across_partitions(spark):
    rows = (
        generate_random_rows(1, {1: 3000, 2: 4})
        + [(1, 7, "user", "Same again.")] * 2000
    )
    with scattered(spark):
        repairs = repair_conversations(
            make_conversations_df(spark, rows), part_bytes=6400
        )
        chunks = collect_rows(
            repairs.split.select(F.size("rows"), spark_partition_id())
        )
    assert (
        max(size for size, _ in chunks) <= 101
        and len({partition_id for _, partition_id in chunks}) > 1
    )
    assert collect_rows(repairs.whole, "conv_id") == [(2,)]


def test_custom_column_names_string_ids_and_extreme_turn_numbers(spark):
    df = make_conversations_df(
        spark, [(1, -(2**63), "user", "Far?"), (1, 2**63 - 1, "assistant", "Very.")]
    )
    renamed_df = df.selectExpr(
        "string(conv_id) AS `chat.id`", "turn AS role", "role AS text", "text AS turn"
    )
    repairs = repair_conversations(
        renamed_df, id_col="chat.id", turn_col="role", role_col="text", text_col="turn"
    )
    assert collect_rows(repairs.report(), "conv_id", "gaps", "audit") == [
        ("1", None, "KK")
    ]


def test_empty_table_returns_no_rows(spark):
    repairs = repair_conversations(make_conversations_df(spark, []))
    assert repairs.report().collect() == repairs.turns().collect() == []
