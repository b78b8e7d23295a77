"""Minimum-cost path search over a sequence of steps, using depth-first branch and bound.

Each step lists the moves available from every state. A path's ``audit`` is the concatenation of its
move labels, and cost ties are broken by the lexicographically smallest audit. Within a step, the
labels of each state must be prefix-free.
"""

import math
from collections.abc import Sequence
from functools import lru_cache
from typing import NamedTuple

# Maximum number of consecutive steps evaluated together for the lower bound.
_LOWER_BOUND_STEPS = 3


class Move(NamedTuple):
    label: str
    cost: int
    state: int


class Path(NamedTuple):
    cost: int
    audit: str


# The available moves, indexed by state and sorted by label.
Step = tuple[tuple[Move, ...], ...]

_NO_PATH = (math.inf, "")


def find_min_cost_path(
    steps: Sequence[Step], start_state: int, goal_state: int
) -> Path | None:
    """Return the minimum-cost path between two states, or None if no path exists.

    The greedy path is the initial incumbent. A prefix is pruned if its lower bound cannot beat the
    incumbent, or if an equal or better prefix has reached the same node, since both have the same
    continuations. The incumbent is optimal once the stack is empty. Prefixes are explored in audit
    order, so a node is re-expanded only at a strictly lower cost, never on a tie.
    """
    viable = _viable_states(steps, goal_state)
    if start_state not in viable[0]:
        return None
    lower_bounds = suffix_lower_bounds(steps)
    incumbent = _greedy_path(steps, start_state, viable)
    best_prefixes: list[dict[int, tuple[int, str]]] = [{} for _ in viable]
    stack = [(0, "", 0, start_state)]
    while stack:
        cost, audit, depth, state = stack.pop()
        if (cost + lower_bounds[depth], audit) >= incumbent:
            continue
        if (cost, audit) >= best_prefixes[depth].get(state, _NO_PATH):
            continue
        best_prefixes[depth][state] = cost, audit
        if depth == len(steps):
            incumbent = Path(cost, audit)
            continue
        for label, move_cost, next_state in reversed(steps[depth][state]):
            if next_state in viable[depth + 1]:
                stack.append((cost + move_cost, audit + label, depth + 1, next_state))
    return incumbent


def suffix_lower_bounds(steps: Sequence[Step]) -> list[int]:
    """Return a lower bound on the cost of the remaining steps at each depth.

    The bound is a relaxation: the steps are split into short segments that may start in any state.
    """
    bounds = [0] * (len(steps) + 1)
    for start in reversed(range(len(steps))):
        stops = range(start + 1, min(start + _LOWER_BOUND_STEPS, len(steps)) + 1)
        bounds[start] = max(
            _min_cost(*steps[start:stop]) + bounds[stop] for stop in stops
        )
    return bounds


@lru_cache(maxsize=4096)
def _min_cost(*steps: Step) -> int:
    frontier = {(0, state) for state in range(len(steps[0]))}
    for step in steps:
        frontier = {
            (cost + move.cost, move.state)
            for cost, state in frontier
            for move in step[state]
        }
    return min(frontier)[0]


def _viable_states(steps: Sequence[Step], goal_state: int) -> list[set[int]]:
    """Return the states from which the goal is reachable at each depth."""
    viable = [{goal_state}]
    for step in reversed(steps):
        next_viable = viable[-1]
        viable.append(
            {
                state
                for state, moves in enumerate(step)
                if any(m.state in next_viable for m in moves)
            }
        )
    return viable[::-1]


def _greedy_path(steps: Sequence[Step], state: int, viable: list[set[int]]) -> Path:
    cost, audit = 0, ""
    for step, next_viable in zip(steps, viable[1:]):
        move = min(
            (move for move in step[state] if move.state in next_viable),
            key=lambda m: m.cost,
        )
        cost, audit, state = cost + move.cost, audit + move.label, move.state
    return Path(cost, audit)
