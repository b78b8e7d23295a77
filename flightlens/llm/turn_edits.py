"""Turn-level fault detection, and the edit operations and costs used to repair a conversation.

A valid conversation is either empty, or an optional system turn followed by one or more pairs of a
user turn and an assistant turn. Roles are identified by their first letter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, lru_cache
from typing import NamedTuple

from flightlens.llm.edit_search import Move, Path, Step, find_min_cost_path

# States of the conversation state machine. ``CLOSED`` is the final state of a valid conversation.
STATES = EMPTY, INSTRUCTED, ASKED, ANSWERED, CLOSED = range(5)
DELETE, INSERT, KEEP, REROLE = "DIKR"
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
LEGAL_PAIRS = ("su", "ua", "au")

_ROLE_INITIALS = {b"s": "s", b"u": "u", b"a": "a"}
_SENTENCE_TERMINATORS = (b".", b"!", b"?")
# Indexed by state; maps each allowed role to the next state.
_STATE_TRANSITIONS = (
    {"s": INSTRUCTED, "u": ASKED},
    {"u": ASKED},
    {"a": ANSWERED},
    {"u": ASKED},
)


@dataclass(frozen=True)
class EditCosts:
    """Positive integer costs. Keeping a turn is free; retaining a truncated one adds ``truncated``."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


class TurnDiagnosis(NamedTuple):
    """A turn's role ``initial`` (``?`` for an unknown role) and its first fault, if any."""

    initial: str
    fault: str | None


def diagnose_turns(turns: Sequence[dict]) -> tuple[TurnDiagnosis, ...]:
    """Diagnose turns with binary ``role`` and ``text``. ``repeats`` flags copies of earlier turns."""
    seen, diagnoses = set(), []
    for turn in turns:
        dedup_key = (turn["role"], turn["text"])
        text = turn["text"].rstrip()
        fault_flags = (
            not text,
            turn["repeats"] or dedup_key in seen,
            not text.endswith(_SENTENCE_TERMINATORS),
        )
        fault = next(
            (name for name, applies in zip(FAULTS, fault_flags) if applies), None
        )
        diagnoses.append(
            TurnDiagnosis(_ROLE_INITIALS.get(turn["role"][:1], "?"), fault)
        )
        seen.add(dedup_key)
    return tuple(diagnoses)


@lru_cache(maxsize=1 << 14)
def cheapest_edits(
    turns: tuple[TurnDiagnosis, ...],
    start_state: int,
    goal_state: int,
    costs: EditCosts,
) -> Path | None:
    """Find the minimum-cost edit path through the turns from ``start_state`` to ``goal_state``."""
    steps = [_build_turn_step(turn, costs) for turn in turns]
    return find_min_cost_path(
        [*steps, _build_closing_step(costs)] if goal_state == CLOSED else steps,
        start_state,
        goal_state,
    )


def apply_edits(turns: Sequence[dict], edits: str, state: int) -> Iterator[tuple]:
    """Yield the number, role, text and edit of each output turn. Inserted turns have no number."""
    remaining_turns = iter(turns)
    for edit in edits:
        turn = {"turn": None, "text": b""} if edit == INSERT else next(remaining_turns)
        if edit != DELETE:
            role = (
                turn["role"]
                if edit == KEEP
                else b"assistant" if state == ASKED else b"user"
            )
            state = _STATE_TRANSITIONS[state][_ROLE_INITIALS[role[:1]]]
            yield turn["turn"], role, turn["text"], edit


def _next_state(state: int) -> int:
    """Return the state after the next expected user or assistant turn."""
    return ANSWERED if state == ASKED else ASKED


@cache
def _build_turn_step(turn: TurnDiagnosis, costs: EditCosts) -> Step:
    """Build the candidate moves for a turn from each state.

    An insertion is attached to the next retained turn, where two in a row are never optimal.
    """
    penalty = costs.truncated if turn.fault == TRUNCATED else 0

    def generate_moves(state: int) -> Iterator[Move]:
        yield Move(DELETE, costs.delete, state)
        if turn.fault in (BLANK, DUPLICATE):
            return
        after_insertion = (INSERT, costs.insert + penalty, _next_state(state))
        for prefix, cost, current_state in (after_insertion, ("", penalty, state)):
            if turn.initial in _STATE_TRANSITIONS[current_state]:
                yield Move(
                    prefix + KEEP, cost, _STATE_TRANSITIONS[current_state][turn.initial]
                )
            yield Move(prefix + REROLE, cost + costs.rerole, _next_state(current_state))

    return tuple(tuple(generate_moves(state)) for state in range(CLOSED))


@cache
def _build_closing_step(costs: EditCosts) -> Step:
    missing_turns = {EMPTY: 0, INSTRUCTED: 2, ASKED: 1, ANSWERED: 0}
    return tuple(
        (Move(INSERT * n, costs.insert * n, CLOSED),) for n in missing_turns.values()
    )
