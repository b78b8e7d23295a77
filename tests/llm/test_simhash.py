"""Test SimHash near-duplicate grouping against a pure-Python all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from flightlens.llm import queries, simhash
from flightlens.llm.components import connected_components
from flightlens.llm.text import WORD_PATTERN
from tests.building import make_df, read_input, settings, values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
)

ALL_BITS = (1 << 64) - 1


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: list[int], max_distance: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    roots = list(range(len(fingerprints)))
    for a, b in combinations(range(len(fingerprints)), 2):
        if (
            (fingerprints[a] ^ fingerprints[b]) & ALL_BITS
        ).bit_count() <= max_distance and roots[a] != roots[b]:
            low, high = sorted((roots[a], roots[b]))
            roots = [low if index == high else index for index in roots]
    return roots


def test_fingerprints_match_reference(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "A b",
        "a b c d",
        "ÄB c\x0bd\x1ce f",
        "x y " * 100_000,
    ]
    docs = make_documents(spark, enumerate(texts)).withColumn(
        "bits", simhash.simhash_fingerprint("text")
    )
    assert [bits & ALL_BITS for bits in values(docs, "bits")] == [
        *map(plain_fingerprint, texts)
    ]


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_near_duplicate_components_match_brute_force(spark, distance):
    rng = random.Random(distance)
    fingerprints = [0, ALL_BITS, *(rng.getrandbits(64) for _ in range(100))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    signed = sorted({bits - (bits >> 63 << 64) for bits in fingerprints})
    df = make_df(
        spark, {"fingerprint": "bigint"}, [{"fingerprint": bits} for bits in signed]
    )
    edges = simhash.find_near_duplicate_pairs(df, distance, len(signed))
    roots = dict(values(connected_components(edges), "node", "root"))
    expected = [signed[index] for index in reference_components(signed, distance)]
    assert [roots.get(bits, bits) for bits in signed] == expected


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(0).sample(range(200), 200)
    chain_edges = [{"a": a, "b": b} for a, b in zip(nodes, nodes[1:])]
    edges = make_df(
        spark, {"a": "bigint", "b": "bigint"}, [*chain_edges, {"a": 500, "b": 500}]
    )
    assert values(connected_components(edges), "node", "root") == [
        (n, 0) for n in range(1, 200)
    ]


def test_query_matches_brute_force(spark, tiny_dir):
    texts = read_input(tiny_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    fingerprints = [plain_fingerprint(text) for text in texts]
    expected = list(
        zip(
            (f"{bits:016x}" for bits in fingerprints),
            reference_components(fingerprints, 3),
        )
    )
    result = queries.simhash_components(spark, tiny_dir)
    assert values(result, "fingerprint", "component_id") == expected


def test_keeps_one_row_per_near_duplicate_group(spark):
    text = generate_text(random.Random(0), 5000)
    rows = [
        (None, text),
        (7, text.upper()),
        (3, f"{text} more"),
        (4, None),
        (5, ""),
        (None, "a"),
    ]
    docs = make_documents(
        spark, [*rows, (6, "twice", "b"), (6, "twice", "a"), (6, "another text")]
    )
    with settings(spark, NO_BROADCAST_CONF):
        deduped = simhash.drop_near_duplicates(docs)
        assert (
            values(deduped, "doc_id") == [None, 3, 4, 6, 6]
            and deduped.columns == docs.columns
        )
        assert_extra_columns_preserved(deduped)
    groups = simhash.near_duplicate_groups(make_documents(spark, rows))
    assert values(groups, "component_id", by=["doc_id", "component_id"]) == [
        None,
        3,
        3,
        4,
        4,
        3,
    ]
    assert simhash.drop_near_duplicates(docs.limit(0)).isEmpty()
