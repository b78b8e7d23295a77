"""Tests for conversation repair against exhaustive search. All chat turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest

from flightlens.llm.conversations import repair_conversations, summarize_repairs
from flightlens.llm.edit_search import Move, find_min_cost_path, suffix_lower_bounds
from flightlens.llm.turn_edits import (
    CLOSED,
    EMPTY,
    TurnDiagnosis,
    EditCosts,
    cheapest_edits,
)
from tests.building import settings, values
from tests.llm.corpus import NO_BROADCAST_CONF, make_df_with_extra_columns

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}
SOUND = re.compile("(s?(ua)+)?")
SOUND_SO_FAR = re.compile("s?(ua)*u?")


def reference_repairs(
    turns: list[tuple], costs: EditCosts, prune=lambda found: found
) -> tuple:
    """Return the cheapest ``(cost, audit, turns)`` repair of ``(role, text, fault)`` turns.

    ``prune`` filters the candidate repairs after each step.
    """

    def role_initials(repair: tuple) -> str:
        return "".join(role[:1] or "?" for role, _ in repair[2])

    def expand(found: list[tuple], edits: list[tuple]) -> list[tuple]:
        expanded = (
            tuple(a + b for a, b in zip(repair, edit))
            for repair in found
            for edit in edits
        )
        return prune(
            [
                repair
                for repair in expanded
                if SOUND_SO_FAR.fullmatch(role_initials(repair))
            ]
        )

    roles = ("user", "assistant")
    inserts = [(0, "", ()), *((costs.insert, "I", ((role, ""),)) for role in roles)]
    candidates = expand(expand([(0, "", ())], inserts), inserts)
    for role, text, fault in turns:
        edits, penalty = [(costs.delete, "D", ())], costs.truncated * (
            fault == "truncated"
        )
        if fault in (None, "truncated"):
            edits += [
                (penalty + costs.rerole, "R", ((new_role, text),)) for new_role in roles
            ]
            edits.append((penalty, "K", ((role, text),)))
        candidates = expand(expand(expand(candidates, edits), inserts), inserts)
    return min(
        repair for repair in candidates if SOUND.fullmatch(role_initials(repair))
    )


def best_per_last_role(found: list[tuple]) -> list[tuple]:
    return [
        *{
            r[2][-1][0][:1] if r[2] else "": r for r in sorted(found, reverse=True)
        }.values()
    ]


def reference_summaries(rows: list[tuple], conv_ids: set) -> list[tuple]:
    result = []
    for conv_id in sorted(conv_ids, key=lambda n: (n is not None, n)):
        conv_rows = [
            (n is not None, n, r or "", t or "") for c, n, r, t in rows if c == conv_id
        ]
        turns, turn_numbers = [], {n for has_number, n, *_ in conv_rows if has_number}
        for *_, role, text in sorted(conv_rows):
            last_char = text.strip(" \t\n\x0b\x0c\r")[-1:]
            is_duplicate = any(turn[:2] == (role, text) for turn in turns)
            fault = (
                "duplicate"
                if is_duplicate
                else None if last_char in ".!?" else "truncated"
            )
            turns.append((role, text, fault if last_char else "blank"))
        cost, audit, repaired_turns = reference_repairs(
            turns, EditCosts(), best_per_last_role
        )
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            sum(t[2] == fault for t in turns)
            for fault in ("blank", "duplicate", "truncated")
        ]
        illegal_transitions = sum(
            a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairwise(turns)
        )
        digest = hashlib.sha256(
            "\n".join(map(":".join, repaired_turns)).encode()
        ).hexdigest()
        result.append(
            (conv_id, gaps, *fault_counts, illegal_transitions, cost, audit, digest)
        )
    return result


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(5, 2, 1, 2), EditCosts(1, 9, 4, 1)]
)
def test_cheapest_edits_match_exhaustive_search(costs):
    turn_types = list(product("sua?", (None, "truncated", "blank")))
    rng = random.Random(0)
    cases = [turns for size in range(3) for turns in product(turn_types, repeat=size)]
    for turns in cases + [rng.choices(turn_types, k=3) for _ in range(40)]:
        expected = reference_repairs(
            [(role, "", fault) for role, fault in turns], costs
        )[:2]
        diagnoses = tuple(TurnDiagnosis(*turn) for turn in turns)
        assert cheapest_edits(diagnoses, EMPTY, CLOSED, costs) == expected


def test_lower_bounds_hold_and_ties_avoid_exponential_search():
    # Each fork has two equal-cost paths, and the greedy one's audit string sorts later.
    fork = ((Move("a", 1, 1), Move("b", 0, 2)), (), ())
    join = ((), (Move("c", 0, 0),), (Move("c", 1, 0),))
    assert suffix_lower_bounds([fork, join] * 2) == [2, 1, 1, 0, 0]
    assert find_min_cost_path([fork, join] * 500, 0, 0) == (500, "ac" * 500)
    assert find_min_cost_path([fork], 0, 0) is None


@pytest.mark.parametrize(
    ("segment_turns", "changed"), [(64, {}), (4, NO_BROADCAST_CONF)]
)
def test_segmented_repair_matches_whole_conversation_repair(
    spark, segment_turns, changed
):
    rng, rows = random.Random(1), []
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    for conv_id, size in [(None, 3), (0, 150), *((n, n % 20) for n in range(1, 80))]:
        for i in range(size):
            text = rng.choice([f"t{i}.", f"t{i}? \n", f"t{i}", "Hi!", " ", None])
            turn = rng.choice([2 * i] * 6 + [None, 0])
            rows += [(conv_id, turn, rng.choice(roles), text)] * rng.choice(
                [1, 1, 1, 2]
            )
    with settings(spark, changed):
        segments = repair_conversations(
            make_df_with_extra_columns(spark, TURN_SCHEMA, rows),
            segment_turns=segment_turns,
        )
        assert values(summarize_repairs(segments), "*") == reference_summaries(
            rows, {r[0] for r in rows}
        )
        assert max(map(len, values(segments, "initials"))) == segment_turns


def test_returns_repaired_turns(spark):
    long_text = "word " * 500_000 + "end."
    messages = [
        ("system", "Be brief."),
        ("user", "Hi!"),
        ("user", "Hi!"),
        ("tool", long_text),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate([*messages, ("user", "And the")])]
    (turns,) = values(
        repair_conversations(make_df_with_extra_columns(spark, TURN_SCHEMA, rows)),
        "turns",
    )
    assert [tuple(turn.values()) for turn in turns] == [
        (0, "system", "Be brief.", "K"),
        (1, "user", "Hi!", "K"),
        (3, "assistant", long_text, "R"),
    ]


def test_conversations_without_turns(spark):
    segments = repair_conversations(make_df_with_extra_columns(spark, TURN_SCHEMA, []))
    assert summarize_repairs(segments).isEmpty()
    expected_conversations = make_df_with_extra_columns(
        spark, TURN_SCHEMA, [(7,), (7,)]
    )
    assert values(
        summarize_repairs(segments, expected_conversations), "*"
    ) == reference_summaries([], {7})
