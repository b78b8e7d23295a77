"""Temporal joins: the latest row as of a timestamp, and the first rows after it.

Both avoid a per-key cross product. The two sides are unioned into one sorted series, in which each
left row reads the right rows that precede it, so the cost is one shuffle and a sort.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from flightlens.operators.columns import with_columns, select_columns
from flightlens.operators.series import Series


class Timeline(NamedTuple):
    """A DataFrame with a timestamp expression and an integer tie-breaker expression.

    ``rows`` is scanned more than once, so it should be stored, cached or cheap to recompute.
    """

    rows: DataFrame
    time: str
    tie: str


def join_as_of(
    left: Timeline, right: Timeline, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add the latest right row at or before each left row's timestamp, as a struct.

    For equal timestamps, the highest tie-breaker is chosen. Null keys and timestamps never match.
    """
    matched_df = _join_nearest_rows(left, right, on, output_col, count=1, forward=False)
    return with_columns(matched_df, **{output_col: f"{output_col}[0]"})


def join_following(
    left: Timeline, right: Timeline, on: Sequence[str], output_col: str, count: int
) -> DataFrame:
    """Add the first ``count`` right rows strictly after each left row's timestamp.

    The new column is an array of structs ordered by timestamp and tie-breaker, padded with nulls.
    Null keys and timestamps never match.
    """
    return _join_nearest_rows(left, right, on, output_col, count, forward=True)


def _join_nearest_rows(
    left: Timeline,
    right: Timeline,
    on: Sequence[str],
    output_col: str,
    count: int,
    forward: bool,
) -> DataFrame:
    """Join the nearest right rows. Forward joins reverse the sort with ``~`` to avoid overflow."""
    invert_op = "~" if forward else ""

    def build_sort_keys(side: Timeline, sorts_last: bool) -> dict[str, str]:
        return {
            "_time": f"{invert_op}unix_micros({side.time})",
            "_goes_last": str(sorts_last),
            "_tie": f"{invert_op}bigint({side.tie})",
        }

    value_cols = ", ".join(column for column in right.rows.columns if column not in on)
    not_null_filter = " AND ".join(f"{expr} IS NOT NULL" for expr in (*on, right.time))
    right_df = select_columns(
        right.rows.filter(not_null_filter),
        *on,
        **build_sort_keys(right, sorts_last=forward),
        _answer=f"struct({value_cols})",
    )
    left_df = with_columns(left.rows, **build_sort_keys(left, sorts_last=not forward))
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    sort_cols = ("_time", "_goes_last", "_tie")
    matched_df = Series.over(union_df, on, sort_cols).preceding(
        union_df, "_answer", output_col, count
    )
    return matched_df.filter(f"_goes_last = {not forward}").drop(*sort_cols, "_answer")
