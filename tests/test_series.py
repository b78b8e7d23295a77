"""Test ordered scans and temporal joins against brute-force results, with and without hot-key slicing."""

import random
from datetime import timedelta

import pytest

from flightlens.operators.neighbours import Timeline, join_as_of, join_following
from flightlens.operators.series import Series, with_global_row_number
from tests.building import utc_time, make_df, settings, values

SERIES_SCHEMA = {
    "id": "bigint",
    "key": "string",
    "time": "timestamp",
    "amount": "bigint",
}
SORT_KEYS = ("time IS NULL", "time", "id")


def random_rows(seed: int, count: int) -> list[dict]:
    """Generate rows with one hot key, tied timestamps, sparse amounts and nulls in all columns but ``id``."""
    rng = random.Random(seed)
    times = [
        None,
        *(
            utc_time("06:00") + timedelta(minutes=minute)
            for minute in (0, 0, 0, *range(12))
        ),
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-999, 999), count - 2)]
    return [
        {
            "id": row_id,
            "key": rng.choice(["hot"] * 9 + ["warm", "warm", None, f"rare{row_id}"]),
            "time": rng.choice(times),
            "amount": rng.randrange(100) if rng.random() < 0.15 else None,
        }
        for row_id in ids
    ]


def get_preceding_rows(rows: list[dict]) -> list[list[dict]]:
    """For each row in ID order, return the rows with the same key that sort before it."""

    def sort_key(row: dict) -> tuple:
        return (row["time"] is None, row["time"] or 0, row["id"])

    sorted_rows = sorted(rows, key=sort_key)
    return [
        [
            other
            for other in sorted_rows
            if other["key"] == row["key"] and sort_key(other) < sort_key(row)
        ]
        for row in sorted(rows, key=lambda row: row["id"])
    ]


@pytest.fixture(params=["whole", "sliced"])
def sliced(request) -> bool:
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")
    return request.param == "sliced"


def test_running_totals(spark, sliced):
    rows = random_rows(1, 300)
    df = make_df(spark, SERIES_SCHEMA, rows)
    series = Series.over(df, ["key"], SORT_KEYS)
    assert bool(series.cuts) == sliced
    totals_df = series.running_totals(df, total="amount", n="1")
    expected = [
        (sum(row["amount"] or 0 for row in preceding), len(preceding))
        for preceding in get_preceding_rows(rows)
    ]
    assert values(totals_df, "total", "n") == expected


@pytest.mark.parametrize("count", [1, 4])
def test_preceding_values_span_slice_boundaries(spark, sliced, count):
    rows = random_rows(2, 300)
    df = make_df(spark, SERIES_SCHEMA, rows)
    actual_df = Series.over(df, ["key"], SORT_KEYS).preceding(
        df, "amount", "before", count
    )
    preceding_amounts = (
        [row["amount"] for row in reversed(preceding)]
        for preceding in get_preceding_rows(rows)
    )
    expected = [
        ([a for a in amounts if a is not None] + [None] * count)[:count]
        for amounts in preceding_amounts
    ]
    assert values(actual_df, "before") == expected


def test_row_numbers_follow_global_sort_order(spark):
    rows = random_rows(3, 900)
    numbered_df = with_global_row_number(
        make_df(spark, SERIES_SCHEMA, rows), ["key", "id"], "number"
    )
    expected = [
        row["id"] for row in sorted(rows, key=lambda row: (row["key"] or "", row["id"]))
    ]
    assert values(numbered_df, "number", "id", by=["number"]) == list(
        enumerate(expected, start=1)
    )


def test_as_of_and_following_joins_match_brute_force(spark, sliced):
    left_rows = random_rows(4, 150)
    right_rows = random_rows(5, 60)
    left, right = (
        Timeline(make_df(spark, SERIES_SCHEMA, rows), "time", "id")
        for rows in (left_rows, right_rows)
    )
    candidates = sorted(
        (row["time"], row["id"], row["key"])
        for row in right_rows
        if row["time"] and row["key"]
    )
    expected_as_of, expected_following = [], []
    for left_row in sorted(left_rows, key=lambda row: row["id"]):
        time = left_row["time"]
        matches = [
            (t, id_) for t, id_, key in candidates if key == left_row["key"] and time
        ]
        expected_as_of.append(
            next((id_ for t, id_ in reversed(matches) if t <= time), None)
        )
        expected_following.append(
            ([id_ for t, id_ in matches if t > time] + [None] * 3)[:3]
        )

    assert (
        values(join_as_of(left, right, ["key"], "found"), "found.id") == expected_as_of
    )
    assert (
        values(join_following(left, right, ["key"], "found", 3), "found.id")
        == expected_following
    )


def test_hot_key_with_identical_timestamps_is_split_across_partitions(spark):
    skewed_df = spark.range(600_000).selectExpr(
        "id", "IF(id % 3 = 0, -1, id % 5000) AS key", "0 AS time"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = Series.over(skewed_df, ["key"], ["time", "id"]).running_totals(
            skewed_df, n="1"
        )
        hot_key_df = totals_df.selectExpr("*", "spark_partition_id() AS task").filter(
            "key = -1 AND n = id / 3"
        )
        rows_per_partition = values(hot_key_df.groupBy("task").count(), "count")
    assert sum(rows_per_partition) == 200_000
    assert max(rows_per_partition) < 80_000
