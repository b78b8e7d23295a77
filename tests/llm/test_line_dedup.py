"""Test the suffix array and line deduplication against brute-force implementations."""

import os
import random
from itertools import pairwise

import pytest

from flightlens.llm import queries
from flightlens.llm.line_dedup import dedup_lines
from flightlens.llm.suffix_array import build_suffix_array, with_lcp
from tests.building import make_df, read_input, settings, values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_extra_columns_preserved,
    make_documents,
)


def reference_line_dedup(texts: list[str], min_lines: int = 1) -> list[str]:
    """Remove all lines spanned by a previously seen window of ``min_lines`` non-blank lines."""
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [idx for idx, line in enumerate(lines) if line.strip()]
        for indices in zip(*(non_blank[offset:] for offset in range(min_lines))):
            window = tuple(lines[idx] for idx in indices)
            removed.update(range(indices[0], indices[-1] + 1) if window in seen else ())
            seen.add(window)
        results.append(
            "\n".join(line for idx, line in enumerate(lines) if idx not in removed)
        )
    return results


def test_suffix_array_order_and_lcp_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("abz", k=rng.randint(1, 14))) for _ in range(60)]
    texts += ["a" * 15, "ab" * 7, "a" * 15, texts[0]]
    suffixes = {
        100 * n + i: text[i:] for n, text in enumerate(texts) for i in range(len(text))
    }
    schema = {
        "position": "bigint",
        "symbol": "binary",
        "remaining": "int",
        "length": "int",
    }
    rows = [
        (p, s[0].encode() * 2, len(s), len(texts[p // 100]))
        for p, s in suffixes.items()
    ]
    symbols = make_df(spark, schema, [dict(zip(schema, row)) for row in rows])
    suffix_array = with_lcp(build_suffix_array(symbols), symbols)
    order = sorted(suffixes, key=lambda position: (suffixes[position], position))
    lcps = [
        len(os.path.commonprefix(pair)) for pair in pairwise(map(suffixes.get, order))
    ]
    expected = list(zip(range(len(order)), order, [0, *lcps]))
    assert values(suffix_array, "rank", "position", "lcp", by=["rank"]) == expected


@pytest.mark.parametrize("min_lines", [1, 3])
def test_dedup_matches_reference_on_random_documents(spark, min_lines):
    rng = random.Random(min_lines)
    lines = ["a", "b", "c", "d", "e", "f", "", " ", "a long line"]
    texts = [
        "\n".join(rng.choices([*lines, f"only {n}"], k=rng.randint(1, 11)))
        for n in range(80)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        result = dedup_lines(make_documents(spark, enumerate(texts)), min_lines)
        assert values(result, "text") == reference_line_dedup(texts, min_lines)


def test_reports_removed_runs_and_handles_edge_cases(spark):
    long_line = "word " * 200_000
    rows = [
        (None, "a\nb\nc\nanonymous"),
        (1, "first\na\nb\nc"),
        (1, "first\na\nb\nc"),
        (2, "own\n\na\n\nb\nc\n\nb\nlast"),
        (3, None),
        (4, ""),
        (5, f"{long_line}\nx\nx\nx\nx"),
        (6, long_line),
    ]
    result = dedup_lines(make_documents(spark, rows), report="cut")
    actual = values(result, "text", "cut.n_lines", "cut.runs")
    assert [
        (text, n, [tuple(run.values()) for run in runs]) for text, n, runs in actual
    ] == [
        ("anonymous", 3, [(0, 2, 1, 1)]),
        ("first\na\nb\nc", 0, []),
        ("first\na\nb\nc", 0, []),
        ("own\n\n\nlast", 5, [(2, 5, 1, 1), (7, 7, 1, 2)]),
        (None, 0, []),
        ("", 0, []),
        (f"{long_line}\nx", 3, [(2, 2, 5, 1), (3, 3, 5, 1), (4, 4, 5, 1)]),
        ("", 1, [(0, 0, 5, 0)]),
    ]
    assert_extra_columns_preserved(result)


def test_long_duplicate_block_is_removed_as_single_run(spark):
    run = "\n".join(f"line {number}" for number in range(2000))
    texts = [f"first\n{run}", f"before\n{run}\nafter"]
    result = dedup_lines(make_documents(spark, enumerate(texts)), report="cut")
    expected_run = {
        "first_line": 1,
        "last_line": 2000,
        "source_doc_id": 0,
        "source_line": 1,
    }
    assert values(result, "text", "cut.runs") == [
        (texts[0], []),
        ("before\nafter", [expected_run]),
    ]


def test_empty_or_duplicate_free_input_is_unchanged(spark):
    assert dedup_lines(make_documents(spark, [])).isEmpty()
    assert values(dedup_lines(make_documents(spark, [(1, "a\nb")])), "text") == ["a\nb"]


def test_query_matches_brute_force(spark, small_dir):
    texts = read_input(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert values(
        queries.deduplicated_lines(spark, small_dir), "text"
    ) == reference_line_dedup(texts)
