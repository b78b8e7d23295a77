"""Test sequence packing with hand-computed cases and invariants that hold for any input."""

import random

from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from flightlens.llm import queries
from flightlens.llm.packing import best_fit_decreasing, pack
from flightlens.llm.text import word_count
from tests.building import read_input, values
from tests.llm.corpus import make_documents


def assert_valid_packing(chunks, capacities) -> None:
    """Assert that chunks cover each document and sequence without gaps or overlaps.

    Each sequence must also use the smallest capacity that fits its tokens.
    """
    for key, offset, total in (
        (["doc_id", "doc_tokens", "copy"], "doc_offset", "doc_tokens"),
        (["sequence_id"], "sequence_offset", "sequence_tokens"),
    ):
        ordered = chunks.sort_values(offset)
        sizes = ordered.groupby(key, dropna=False).n_tokens
        assert (sizes.cumsum() - ordered.n_tokens == ordered[offset]).all()
        assert (sizes.transform("sum") == ordered[total]).all()
    min_capacity = chunks.sequence_tokens.map(
        lambda load: min(c for c in capacities if c >= load)
    )
    assert (chunks.capacity == min_capacity).all()


def test_chunk_is_assigned_to_best_fitting_bin():
    # First-fit would put the 1 in the same bin as the 7.
    assert [bin_id for bin_id, *_ in best_fit_decreasing([7, 5, 4, 1], {10: 1})] == [
        0,
        1,
        1,
        1,
    ]


def test_new_bin_capacity_depends_on_costs_and_remaining_chunks():
    def get_capacities(sizes, costs):
        return [capacity for _, capacity, *_ in best_fit_decreasing(sizes, costs)]

    assert get_capacities([5, 5, 5, 5], {10: 10, 20: 21}) == [10] * 4
    assert get_capacities([5, 5, 5, 5], {10: 10, 20: 19}) == [20] * 4
    assert get_capacities([6, 6, 6], {10: 10, 20: 21}) == [20] * 3
    assert get_capacities([6, 6, 6, 4, 4, 4], {10: 10, 20: 21}) == [10] * 6


def test_bin_shrinks_to_smallest_sufficient_capacity():
    # A bin of capacity 11 is opened on the assumption that it will fill, but only one 3 fits.
    assert best_fit_decreasing([6, 6, 3, 3], {9: 9, 11: 10}) == [
        (0, 9, 9, 0),
        (1, 9, 9, 0),
        (1, 9, 9, 6),
        (0, 9, 9, 6),
    ]


def test_cost_is_close_to_brute_force_optimum():
    costs = {4: 5, 8: 8, 16: 17}
    rng = random.Random(0)

    def optimal_cost(sizes: list[int], loads: tuple[int, ...] = ()) -> float:
        if not sizes:
            return sum(
                min(costs[length] for length in costs if length >= load)
                for load in loads
            )
        options = [(*loads, sizes[0])]
        options += [
            (*loads[:n], load + sizes[0], *loads[n + 1 :])
            for n, load in enumerate(loads)
        ]
        return min(
            optimal_cost(sizes[1:], option) for option in options if max(option) <= 16
        )

    ratios = []
    for _ in range(200):
        sizes = sorted(rng.choices(range(1, 17), k=7), reverse=True)
        bins = {
            bin_id: capacity
            for bin_id, capacity, *_ in best_fit_decreasing(sizes, costs)
        }
        ratios.append(sum(map(costs.get, bins.values())) / optimal_cost(sizes))
    assert min(ratios) == 1 and max(ratios) < 1.2 and sum(ratios) / len(ratios) < 1.02


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "a b"),
        (1, None),
        (2, ""),
        (3, "w " * 19),
        (4, "a b c"),
        (4, "a b c"),
    ]
    docs = make_documents(spark, rows)
    packed = pack(docs, word_count("text"), {4: 5, 8: 8})
    columns = ("doc_id", "copy", "doc_offset", "n_tokens")
    assert values(packed, *columns, by=columns) == [
        (None, 0, 0, 2),
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 0, 0, 8),
        (3, 0, 8, 8),
        (3, 0, 16, 3),
        (4, 0, 0, 3),
        (4, 1, 0, 3),
    ]
    assert values(packed.where("sequence_id IS NULL"), "doc_id") == [1, 2]
    assert_valid_packing(packed.where("n_tokens > 0").toArrow().to_pandas(), (4, 8))
    assert pack(docs.limit(0), word_count("text")).isEmpty()


def test_skewed_doc_ids_are_sharded_evenly_and_deterministically(spark):
    docs = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS doc_id")
    token_count = pmod(F.hash("doc_id"), lit(900)) + 1
    sort_columns = ["doc_id", "copy"]
    first, second = (
        pack(df, token_count, pieces_per_shard=2000)
        .orderBy(sort_columns)
        .toArrow()
        .to_pandas()
        for df in (docs, docs.repartition(3))
    )
    assert first.equals(second) and len(first) == 30_000
    assert_valid_packing(first, (512, 1024, 2048, 4096))
    assert (first.sequence_id // 2**32).value_counts().max() < 2200


def test_query_packs_all_tokens_with_high_utilization(spark, small_dir):
    chunks = queries.packed_sequences(spark, small_dir).toArrow().to_pandas()
    texts = read_input(small_dir, "documents")["text"].to_pylist()
    assert chunks.n_tokens.sum() == sum(len(text.encode().split()) for text in texts)
    assert_valid_packing(chunks, (512, 1024, 2048, 4096))
    assert (
        chunks.n_tokens.sum()
        > 0.99 * chunks.groupby("sequence_id").capacity.max().sum()
    )
