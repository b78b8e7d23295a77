"""Tests for benchmark decontamination against a brute-force reference."""

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from flightlens.llm import queries
from flightlens.llm.decontamination import (
    decontaminate,
    find_longest_matches,
    with_overlap,
)
from flightlens.llm.shard_index import ShardIndex, SuffixSearch
from flightlens.llm.word_arrays import END_SYMBOL
from tests.building import read_input, settings, values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_extra_columns_preserved,
    make_documents,
    make_df_with_extra_columns,
)

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def words_of(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_overlaps(
    texts: list[str], items: list[tuple], window: int
) -> list[tuple]:
    """Return the word count, matched word positions and matching item IDs for each text."""
    ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for pos in range(max(len(words) - window + 1, min(len(words), 1))):
            ids_by_ngram[words[pos : pos + window]].add(str(item_id))
    result, sizes = [], set(map(len, ids_by_ngram))
    for words in map(words_of, texts):
        spans = (
            (pos, pos + size) for size in sizes for pos in range(len(words) - size + 1)
        )
        matches = [
            (first, stop) for first, stop in spans if words[first:stop] in ids_by_ngram
        ]
        positions = sorted({pos for span in matches for pos in range(*span)})
        ids = sorted(
            {
                item_id
                for first, stop in matches
                for item_id in ids_by_ngram[words[first:stop]]
            }
        )
        result.append((len(words), positions, ids))
    return result


def random_texts(rng: random.Random, count: int, max_words: int) -> list[str]:
    words = ["a ", "A,", "b\n", "7_", "é ", "É "]
    return [
        "".join(rng.choices(words, k=rng.randint(3, max_words))) for _ in range(count)
    ]


def test_suffix_search_finds_longest_match_and_all_occurrences():
    rng = random.Random(0)
    text = [*rng.choices([0, 0, 0, 1, 1, 2, END_SYMBOL], k=300), *[0] * 40, END_SYMBOL]
    query = [
        *rng.choices([0, 1, 2, END_SYMBOL], k=60),
        *text[100:140],
        *[0] * 50,
        END_SYMBOL,
    ]
    index = ShardIndex(np.array(text))
    matches = SuffixSearch(index, np.array(query)).longest()
    for start, (length, first, stop) in enumerate(zip(*matches)):
        suffix = query[start : query.index(END_SYMBOL, start)]
        lcp_lengths = [
            len(os.path.commonprefix([suffix, text[pos:]])) for pos in range(len(text))
        ]
        assert length == max(lcp_lengths)
        assert sorted(index.order[first:stop]) == [
            pos for pos, n in enumerate(lcp_lengths) if n == length
        ]


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 800, "shard_bytes": 150}])
def test_results_are_independent_of_shard_and_block_size(spark, sizes):
    rng = random.Random(1)
    texts = random_texts(rng, 80, 60)
    items = list(enumerate(random_texts(rng, 24, 9)))
    docs = make_documents(spark, enumerate(texts))
    benchmark = make_df_with_extra_columns(spark, ITEM_SCHEMA, items)
    with settings(spark, NO_BROADCAST_CONF):
        overlaps = values(with_overlap(docs, benchmark, 5, **sizes), "overlap.*")
    spans = [
        [(span["first"], span["stop"]) for span in doc_spans]
        for _, doc_spans, _ in overlaps
    ]
    hits = [[pos for span in doc_spans for pos in range(*span)] for doc_spans in spans]
    assert [
        (n, positions, ids) for (n, _, ids), positions in zip(overlaps, hits)
    ] == reference_overlaps(texts, items, 5)
    assert all(
        a[1] < b[0] for doc_spans in spans for a, b in zip(doc_spans, doc_spans[1:])
    )

    def reference_longest_match(item: tuple) -> tuple:
        neg_length, *location = min(
            (
                -len(os.path.commonprefix([item[start:], words[pos:]])),
                start,
                doc_id,
                pos,
            )
            for start in range(len(item))
            for doc_id, words in enumerate(map(words_of, texts))
            for pos in range(len(words))
        )
        return -neg_length, *location

    expected = sorted(
        (str(item_id), *reference_longest_match(words_of(text)))
        for item_id, text in items
    )
    assert values(find_longest_matches(docs, benchmark, **sizes), "*") == expected


def test_edge_case_rows(spark):
    repeated_text = "la " * 200_000
    items = [
        (1, repeated_text),
        (2, "Short one"),
        (2, "other"),
        (None, "nameless"),
        (3, None),
        (4, "?!"),
    ]
    benchmark = make_df_with_extra_columns(spark, ITEM_SCHEMA, items * 2)
    rows = [
        (None, "a SHORT, one"),
        (1, None),
        (2, ""),
        (3, f"x {repeated_text} {repeated_text}"),
        (4, "nameless"),
    ]
    rows += [(5, "short"), (6, "one other"), (6, "one other")]
    docs = make_documents(spark, rows).withColumn("overlap", lit("own")).coalesce(1)
    overlaps = values(with_overlap(docs, benchmark), "overlap.*")
    assert [
        (n, [tuple(span.values()) for span in spans], ids) for n, spans, ids in overlaps
    ] == [
        (3, [(1, 3)], ["2"]),
        (0, [], []),
        (0, [], []),
        (400_001, [(1, 400_001)], ["1"]),
        (1, [(0, 1)], []),
        (1, [], []),
        *[(2, [(1, 2)], ["2"])] * 2,
    ]
    clean_docs = decontaminate(
        docs, benchmark.filter("item_id <> 1 OR item_id IS NULL")
    )
    assert values(clean_docs, "doc_id", "overlap") == [(n, "own") for n in (1, 2, 3, 5)]
    assert_extra_columns_preserved(clean_docs)
    assert decontaminate(docs, benchmark.limit(0)).count() == len(rows)
    assert decontaminate(docs.limit(0), benchmark).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    texts = read_input(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    items = [
        tuple(row.values()) for row in read_input(small_dir, "benchmark").to_pylist()
    ]
    expected = [
        (
            n,
            len(positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(positions),
        )
        for n, positions, ids in reference_overlaps(texts, items, 10)
    ]
    assert any(row[-1] for row in expected)
    result = queries.benchmark_overlaps(spark, small_dir)
    assert values(result, *result.columns[1:]) == expected
