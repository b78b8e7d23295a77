"""Test source mixing against hand-computed targets and expected sample sizes."""

from collections import Counter

import pytest

from flightlens.llm import mixing, queries
from flightlens.llm.text import word_count
from tests.building import make_df, read_input, settings, values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_extra_columns_preserved,
    make_documents,
)


def compute_source_rates(docs):
    sizes = mixing.compute_source_sizes(docs, word_count("text"))
    return mixing.compute_sampling_rates(mixing.with_round_robin_weights(sizes))


def make_weighted_df(spark, *rows):
    schema = {"source": "string", "source_size": "bigint", "weight": "double"}
    return make_df(spark, schema, [dict(zip(schema, row)) for row in rows])


def reference_capped_allocation(sizes: list[int]) -> list[float]:
    """Allocate the budget by weight, cap sources at twice their size, and redistribute the excess."""
    capped = {}
    while True:
        weights = {n: (5, 2, 1)[n % 3] for n in range(len(sizes)) if n not in capped}
        scale = (1.5 * sum(sizes) - sum(capped.values())) / sum(weights.values())
        over_cap = {
            n: 2 * sizes[n]
            for n, weight in weights.items()
            if weight * scale > 2 * sizes[n]
        }
        if not over_cap:
            return [
                capped[n] if n in capped else weights[n] * scale
                for n in range(len(sizes))
            ]
        capped |= over_cap


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    sources = make_weighted_df(
        spark, *((name, 1, 0) for name in ("a", None, "é", "B", "a10"))
    )
    assert dict(
        values(mixing.with_round_robin_weights(sources), "source", "weight")
    ) == {
        "B": 5,
        "a": 2,
        "a10": 1,
        "é": 5,
        None: 2,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # With a budget of 1,500, a is capped immediately. That raises b from 375 to 933, above its cap.
    sources = make_weighted_df(
        spark, ("a", 50, 5), ("b", 250, 2), ("c", 700, 1), ("d", 0, 5)
    )
    assert values(mixing.compute_sampling_rates(sources), "target") == [
        100,
        500,
        900,
        0,
    ]


def test_all_weighted_sources_are_capped_when_budget_exceeds_caps(spark):
    sources = make_weighted_df(
        spark, ("a", 10, 1), ("b", 30, 9), ("c", 60, 0), ("d", 5, None)
    )
    assert values(mixing.compute_sampling_rates(sources), "rate") == [2, 2, 0, 0]


def test_copy_counts_are_floor_or_ceiling_of_rate_and_deterministic(spark):
    docs = make_documents(
        spark, ((n, "one two", "abbcccccc"[n % 9]) for n in range(9000))
    )
    rates = mixing.compute_sampling_rates(
        make_weighted_df(spark, ("a", 2000, 4), ("b", 4000, 5), ("c", 12000, 3)),
        total_share=2 / 3,
    )
    mixed = mixing.mix(docs, rates)
    copies = Counter(values(mixed, "doc_id", "source"))
    for source, allowed, total in (
        ("a", {2}, 2000),
        ("b", {1, 2}, 2500),
        ("c", {1}, 1500),
    ):
        counts = [n for (_, name), n in copies.items() if name == source]
        assert set(counts) == allowed and sum(counts) == pytest.approx(total, rel=0.06)
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            Counter(values(mixing.mix(docs.repartition(5), rates), "doc_id", "source"))
            == copies
        )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, "w " * 200_000, "s"),
        (2, None, "t"),
    ]
    docs = make_documents(spark, [*rows, (3, "", "t")])
    mixed = mixing.mix(docs, compute_source_rates(docs))
    copies = Counter(values(mixed, "doc_id"))
    assert copies[1] == 4 and copies[None] in (1, 2) and copies.keys() == {1, None}
    assert mixed.columns == docs.columns
    assert_extra_columns_preserved(mixed)
    assert mixing.mix(docs.limit(0), compute_source_rates(docs.limit(0))).isEmpty()


def test_query_allocates_150_percent_of_total_word_count(spark, small_dir):
    mix = (
        queries.source_mix(spark, small_dir).toArrow().to_pandas().sort_values("doc_id")
    )
    texts = read_input(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    assert list(mix["size"]) == [len(text.encode().split()) for text in texts]
    sources = mix.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max"}
    )
    assert (sources["size"] == sources.source_size).all()
    assert sources.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert mix.taken.sum() == pytest.approx(sources.target.sum(), rel=0.03)
    for _, group in mix.groupby("source"):
        fraction = group.rate.iloc[0] % 1
        std_dev = (fraction * (1 - fraction) * (group["size"] ** 2).sum()) ** 0.5
        assert abs(group.taken.sum() - group.target.iloc[0]) <= 3 * std_dev + 1e-6
    assert list(sources.target) == pytest.approx(
        reference_capped_allocation(list(sources.source_size))
    )
    assert (mix.taken <= 2 * mix["size"]).all()
    scales = sources.target / [(5, 2, 1)[n % 3] for n in range(len(sources))]
    assert scales[sources.target < 2 * sources.source_size].min() == pytest.approx(
        scales.max()
    )
