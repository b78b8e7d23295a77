"""SQL expressions that compute delays, choose between delay sources and derive display labels."""

from collections.abc import Sequence
from typing import NamedTuple

from flightlens.functions.numbers import double, round_ratio
from flightlens.functions.text import is_in, quoted
from flightlens.functions.times import MICROS_PER_MINUTE, micros_between

# Terminal statuses, after which a flight's delay can no longer change.
COMPLETED_STATUSES = ("Landed", "Cancelled", "Diverted")
# Flight board statuses for a flight that has left its gate.
IN_PROGRESS_STATUSES = ("EnRoute", "En Route", "Departed", "GateClosed")
# Inclusive thresholds, in minutes, for displaying a delay as minor or major.
MINOR_DELAY, MAJOR_DELAY = 5, 30


class DelayCandidate(NamedTuple):
    """A delay value from one source, with the condition under which it is trusted."""

    source: str
    minutes: str
    believed: str = "TRUE"


def coalesce_delay(
    candidates: Sequence[DelayCandidate], otherwise: str
) -> tuple[str, str]:
    """Return the minutes and source name of the first non-null, trusted candidate."""
    whens = [
        f"WHEN {candidate.minutes} IS NOT NULL AND ({candidate.believed})"
        for candidate in candidates
    ]
    minutes = " ".join(
        f"{when} THEN {candidate.minutes}" for when, candidate in zip(whens, candidates)
    )
    sources = " ".join(
        f"{when} THEN {quoted(candidate.source)}"
        for when, candidate in zip(whens, candidates)
    )
    return f"CASE {minutes} END", f"CASE {sources} ELSE {quoted(otherwise)} END"


def build_delay_candidates(min_board_delay: int) -> list[DelayCandidate]:
    """Return the delay candidates in priority order: status feed, flight board, model.

    The board is trusted only for early or clearly late flights, because it often shows a small or
    zero delay when it has no information yet.
    """
    return [
        DelayCandidate("confirmed", "confirmed_delay_min"),
        DelayCandidate(
            "fids",
            "y_delay_min",
            f"y_delay_min < 0 OR y_delay_min >= {min_board_delay}",
        ),
        DelayCandidate("model", "minutes_ui", f"minutes_ui >= {MINOR_DELAY}"),
    ]


def best_available_time(prefix: str) -> str:
    """Return the board's most reliable departure (``dep``) or arrival (``arr``) time."""
    return f"coalesce({prefix}_runway_utc, {prefix}_rev_utc, {prefix}_pred_utc)"


def confirmed_delay_minutes(scheduled: str, reported: str) -> str:
    """Compute the status feed delay in minutes, rounded half to even to one decimal place."""
    return round_ratio(
        micros_between(scheduled, reported), double(MICROS_PER_MINUTE), 1
    )


def board_delay_minutes(scheduled: str, reported: str) -> str:
    """Compute the fallback board delay in minutes, rounded half away from zero to one decimal place."""
    micros = micros_between(scheduled, reported)
    tenths = (
        f"(abs({micros}) + {MICROS_PER_MINUTE // 20}) DIV {MICROS_PER_MINUTE // 10}"
    )
    return f"(sign({micros}) * ({tenths}) / 10D + 0D)"


def is_completed(op_status: str) -> str:
    """Check whether the flight has a terminal status. A null status yields false."""
    return f"coalesce({is_in(op_status, COMPLETED_STATUSES)}, FALSE)"


def board_op_status(status: str) -> str:
    """Map a flight board status to the equivalent status feed value."""
    return f"""CASE
        WHEN {is_in(status, COMPLETED_STATUSES)} THEN {status}
        WHEN {is_in(status, IN_PROGRESS_STATUSES)} THEN 'EnRoute'
        ELSE 'Scheduled' END"""


def delay_status(minutes: str, op_status: str, on_time_label: str = "'On Time'") -> str:
    """Return the display status: the terminal status if there is one, otherwise the delay category."""
    return f"""CASE
        WHEN {is_completed(op_status)} THEN {op_status}
        WHEN {minutes} >= {MAJOR_DELAY} THEN 'Major Delay'
        WHEN {minutes} >= {MINOR_DELAY} THEN 'Minor Delay'
        WHEN {minutes} < 0 THEN 'Early'
        ELSE {on_time_label} END"""


def is_delayed(status: str) -> str:
    """Check whether a display status counts as delayed. Flights that already landed late do not."""
    return is_in(status, ("Minor Delay", "Major Delay"))


def format_route(movement: str, hub: str, other_airport: str) -> str:
    """Format the route as origin and destination joined by an arrow, with ``?`` for an unknown airport."""
    other = f"coalesce({other_airport}, '?')"
    return f"IF({movement} = 'departure', {hub} || ' → ' || {other}, {other} || ' → ' || {hub})"
