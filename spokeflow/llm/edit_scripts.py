"""Find the minimum-cost edits that make a conversation's role initials match ``(s?(ua)+)?``.

The pattern is a four-state automaton. A backward pass computes the minimum remaining cost from each
state, checkpointing that vector only every sqrt(n) rows. The forward pass recomputes one block of
vectors from each checkpoint and picks the alphabetically first edit that is tight, meaning that it
lies on a minimum-cost path.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import accumulate
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
DELETE, INSERT, KEEP, REROLE = "DIKR"

# A row's kind is its role initial (o for other roles), uppercased if the row is truncated. Two extra
# kinds mark a row that must be deleted and the end of the conversation.
UNUSABLE, END = "x", "$"
ROW_KINDS = "suaoSUAO" + UNUSABLE + END

_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
_EXPECTED_ROLE = ("user", "user", "assistant", "user")

# Minimum remaining cost from each state.
Vector = tuple[float, ...]
ANY_STATE: Vector = (0,) * len(STATES)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit (keep is free), plus the penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(self.rerole, self.delete, self.truncated) < 0 or self.insert < 1:
            raise ValueError(
                "costs must not be negative, and inserting must cost something"
            )


class Transition(NamedTuple):
    """A state transition for one step. The lowest ``order`` breaks cost ties; ``outcome`` is a caller-defined payload."""

    order: str | int
    cost: int
    state: int
    outcome: object


class ShortestPathPlanner:
    """Finds the minimum-cost path through a sequence of steps, given the transitions for each step kind and state."""

    def __init__(self, transitions: Mapping[Hashable, Sequence[Sequence[Transition]]]):
        self.moves = transitions
        self._before = lru_cache(1 << 14)(self._vector_before)
        self._tight = lru_cache(1 << 14)(self._tight_move)

    def walk(
        self, kinds: Sequence, state: int = START, remaining_costs: Vector = ANY_STATE
    ) -> Iterator[Transition]:
        """Yield one transition per step, or nothing if no path from ``state`` ends with a finite remaining cost."""
        stride = math.isqrt(len(kinds)) or 1
        starts = range(0, len(kinds), stride)
        checkpoints = []
        for start in reversed(starts):
            checkpoints.append(remaining_costs)
            remaining_costs = reduce(
                self._before, reversed(kinds[start : start + stride]), remaining_costs
            )
        if remaining_costs[state] == math.inf:
            return
        for start in starts:
            block = kinds[start : start + stride]
            vectors = list(
                accumulate(reversed(block[1:]), self._before, initial=checkpoints.pop())
            )
            for kind in block:
                transition = self._tight(state, kind, vectors.pop())
                state = transition.state
                yield transition

    def _vector_before(self, remaining_costs: Vector, kind: Hashable) -> Vector:
        """Return the previous step's cost vector. Only relative costs matter, so subtract the minimum to improve cache hits."""
        costs = [
            min(
                (t.cost + remaining_costs[t.state] for t in transitions),
                default=math.inf,
            )
            for transitions in self.moves[kind]
        ]
        min_cost = min(costs)
        return tuple(cost - min_cost if cost < math.inf else cost for cost in costs)

    def _tight_move(
        self, state: int, kind: Hashable, remaining_costs: Vector
    ) -> Transition:
        return min(
            self.moves[kind][state],
            key=lambda t: (t.cost + remaining_costs[t.state], t.order),
        )


class EditScript(NamedTuple):
    """Edit codes, total cost, and the edit, source row index (if any) and new role of each output turn."""

    audit: str
    cost: int
    steps: list[tuple[str, int | None, str | None]]


class PartTransition(NamedTuple):
    """Cost and output turn count of a part's optimal script for a given entry and exit state."""

    entry: int
    exit: int
    cost: int
    turns: int


class ConversationEditor:
    """Computes edit scripts for whole conversations, or for the parts of one that is too long for a single task."""

    def __init__(self, costs: EditCosts):
        self._rows = ShortestPathPlanner(
            {
                kind: [list(_row_transitions(kind, state, costs)) for state in STATES]
                for kind in ROW_KINDS
            }
        )

    def script(
        self, kinds: str, entry_state: int = START, exit_state: int | None = None
    ) -> EditScript | None:
        """Return the optimal script between two states, if any. Without ``exit_state``, the conversation ends here."""
        if exit_state is None:
            path = list(self._rows.walk(kinds + END, entry_state))
        else:
            path = list(
                self._rows.walk(
                    kinds,
                    entry_state,
                    tuple(0 if state == exit_state else math.inf for state in STATES),
                )
            )
        steps = [
            (edit, None if edit == INSERT else row_index, role)
            for row_index, transition in enumerate(path)
            for edit, role in zip(transition.order, transition.outcome)
        ]
        return (
            EditScript("".join(t.order for t in path), sum(t.cost for t in path), steps)
            if path
            else None
        )

    def crossings(self, kinds: str) -> list[PartTransition]:
        """Summarize a part as its feasible entry-to-exit transitions, sorted by audit string."""
        candidates = []
        for entry_state in STATES:
            for exit_state in STATES:
                if script := self.script(kinds, entry_state, exit_state):
                    candidates.append(
                        (
                            script.audit,
                            PartTransition(
                                entry_state, exit_state, script.cost, len(script.steps)
                            ),
                        )
                    )
        return [transition for _, transition in sorted(candidates)]

    def chain(self, parts: Sequence[Sequence[PartTransition]]) -> list[PartTransition]:
        """Return the transition that the whole conversation's optimal script takes in each part.

        Every audit string of a part ends with the edit of its last row, so none is a prefix of another,
        and their order within the part determines the order of the full audit strings.
        """
        transitions: dict = {END: self._rows.moves[END]}
        for part_index, part_transitions in enumerate(parts):
            candidates = [
                Transition(order, t.cost, t.exit, t)
                for order, t in enumerate(part_transitions)
            ]
            transitions[part_index] = [
                [t for t in candidates if t.outcome.entry == state] for state in STATES
            ]
        return [
            t.outcome
            for t in ShortestPathPlanner(transitions).walk([*range(len(parts)), END])
        ][:-1]


def _row_transitions(kind: str, state: int, costs: EditCosts) -> Iterator[Transition]:
    """Yield a row's possible edits and new roles, with up to two preceding insertions. A third would form a cycle."""
    inserted_roles: tuple[str, ...] = ()
    for num_inserts in range(3):
        insert_codes = INSERT * num_inserts
        cost = costs.insert * num_inserts
        expected_role = _EXPECTED_ROLE[state]
        if kind != END:
            yield Transition(
                insert_codes + DELETE, cost + costs.delete, state, inserted_roles
            )
        elif state in (START, AFTER_ASSISTANT):
            yield Transition(insert_codes, cost, state, inserted_roles)
        if kind not in (UNUSABLE, END):
            cost += costs.truncated * kind.isupper()
            yield Transition(
                insert_codes + REROLE,
                cost + costs.rerole,
                _TRANSITIONS[state][expected_role[0]],
                (*inserted_roles, expected_role),
            )
            if kind.lower() in _TRANSITIONS[state]:
                yield Transition(
                    insert_codes + KEEP,
                    cost,
                    _TRANSITIONS[state][kind.lower()],
                    (*inserted_roles, None),
                )
        inserted_roles = (*inserted_roles, expected_role)
        state = _TRANSITIONS[state][expected_role[0]]
