"""Tests for the double-array trie and collocation mining against brute-force references."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from flightlens.llm import collocations, queries
from flightlens.llm.collocations import mine_collocations, top_collocations
from flightlens.llm.double_array import DEAD, ROOT, DoubleArrayTrie
from flightlens.llm.phrase_counts import CountingLimits
from flightlens.llm.word_arrays import lookup_word_ids
from tests.building import make_df, read_input, settings, values
from tests.llm.corpus import NO_BROADCAST_CONF, make_df_with_extra_columns

TEXT_SCHEMA = {"lang": "string", "text": "string"}


def reference_collocations(
    rows: list[tuple], min_count: int, top_k: int, percent: int = 100
) -> list[tuple]:
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(re.findall(rb"[^\x20\x09]+", clause))
            for size in range(1, 6):
                ngrams = (words[i : i + size] for i in range(len(words) - size + 1))
                counts_by_lang["und" if lang is None else lang].update(ngrams)
    result = []
    for lang, freq in sorted(counts_by_lang.items()):
        n_words = sum(count for words, count in freq.items() if len(words) == 1)
        frequent = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subphrases = (
            (w, w[a:b])
            for w in frequent
            for a in range(len(w))
            for b in range(len(w) + 1)
        )
        subsumed = {
            part
            for w, part in subphrases
            if part != w and 100 * freq[w] >= percent * freq[part]
        }
        scored = []
        for words in frequent - subsumed:
            splits = [
                (k, freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1000 * freq[words] * n_words // (a * b), k, a, b) for k, a, b in splits
            )
            scored.append((-score, -freq[words], b" ".join(words), left, right))
        for rank, (score, neg_count, phrase, left, right) in enumerate(
            sorted(scored)[:top_k], start=1
        ):
            result.append(
                (lang, rank, phrase.decode(), -neg_count, left, right, n_words, -score)
            )
    return result


def test_trie_accepts_only_inserted_paths_and_stays_dense():
    rng = random.Random(0)
    words = [b"%d" % number for number in range(70_000)]
    paths = {(word,) for word in words}
    paths |= {(rng.choice(words[:50]), rng.choice(words)) for _ in range(20_000)}
    paths = sorted(paths)
    trie = DoubleArrayTrie.of(pa.array(paths, pa.list_(pa.binary())))
    assert len(trie.base) < 1.5 * (trie.check >= 0).sum()

    pairs = [path for path in paths if len(path) == 2]
    pairs += [
        (rng.choice([*words[:60], b"?"]), rng.choice(words)) for _ in range(20_000)
    ]
    states = np.full(len(pairs), ROOT)
    for column in zip(*pairs):
        states = trie.advance(states, lookup_word_ids(trie.alphabet, pa.array(column)))
    accepting = dict(zip(paths, trie.accepting))
    assert len(set(trie.accepting)) == len(paths)
    assert states.tolist() == [accepting.get(pair, DEAD) for pair in pairs]


@pytest.mark.parametrize(
    ("limits", "percent", "changed"),
    [
        (CountingLimits(), 100, {}),
        # Nearly every hash bucket is frequent here, so only the tries identify frequent phrases.
        (
            CountingLimits(100_000, 300, bucket_bits=8, sieve_bits=6),
            60,
            NO_BROADCAST_CONF,
        ),
    ],
)
def test_random_texts_match_brute_force(spark, limits, percent, changed):
    rng = random.Random(1)
    fragments = [
        "a ",
        "A\t",
        "b  ",
        "é ",
        "É ",
        "😀 ",
        "ﬀ ",
        "en ",
        "x y z ",
        "p q r s t u ",
        ". ",
        "\r",
    ]
    rows = [
        (
            rng.choice(["en", "und", None, "", "a b"]),
            "".join(rng.choices(fragments, k=30)),
        )
        for _ in range(60)
    ]
    with settings(spark, changed):
        result = mine_collocations(
            make_df_with_extra_columns(spark, TEXT_SCHEMA, rows), 3, 5, percent, limits
        )
        assert values(
            top_collocations(result, 40), "*", by=["lang", "rank"]
        ) == reference_collocations(rows, 3, 40, percent)


def test_score_is_exact_when_products_exceed_64_bits(spark, monkeypatch):
    n_words = 10**15 + 7
    phrase_count = 10**12 + 1
    left = 3 * 10**12 + 1
    right = 10**13 - 1
    rows = [
        ("en", *row)
        for row in zip(("", "x y", "x", "y"), (n_words, phrase_count, left, right))
    ]
    schema = {"lang": "string", "phrase": "string", "count": "bigint"}
    counts = make_df(spark, schema, [dict(zip(schema, row)) for row in rows])
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts)
    assert values(mine_collocations(counts), "score") == [
        1000 * phrase_count * n_words // (left * right)
    ]


def test_edge_case_rows(spark):
    rows = [
        ("en", None),
        ("en", ""),
        ("de", "..."),
        ("fr", "la " * 300_000),
        *[(None, "a b")] * 2,
    ]
    docs = make_df_with_extra_columns(spark, TEXT_SCHEMA, rows)
    actual = values(
        top_collocations(mine_collocations(docs, 2), 9), "*", by=["lang", "rank"]
    )
    assert actual == reference_collocations(rows, 2, 9) and len(actual) == 5
    assert top_collocations(mine_collocations(docs.limit(0)), 9).isEmpty()


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["lang"], row["text"])
        for row in read_input(small_dir, "documents").to_pylist()
    ]
    actual = values(
        queries.top_collocations_by_language(spark, small_dir), "*", by=["lang", "rank"]
    )
    assert actual and actual == reference_collocations(rows, 100, 2000)
