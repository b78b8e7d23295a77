"""Best-fit-decreasing packing of documents into training sequences of several allowed lengths.

Chunks are placed longest first, each into the open sequence with the least remaining capacity that
fits it, regardless of that sequence's length. If none fits, a new sequence is opened at the length
with the lowest cost per expected token. Finally, each sequence is resized to the cheapest length
that fits its contents.

Chunks are hash-partitioned into shards of a fixed expected size and each shard is packed
independently, so memory per task does not grow with the corpus and the output is deterministic.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping, Sequence
from itertools import accumulate
from operator import neg

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

_PLACEMENT_SCHEMA = pa.schema(
    [
        ("sequence_id", pa.int64()),
        ("capacity", pa.int32()),
        ("sequence_tokens", pa.int32()),
        ("sequence_offset", pa.int32()),
    ]
)
_CHUNK_COLUMNS = ("doc_id", "copy", "doc_tokens", "doc_offset", "n_tokens")
_COPIES_PER_BLOCK = 4096


def sequence_costs(
    capacities: Sequence[int] = (512, 1024, 2048, 4096),
    overhead: float = 128,
    attention_span: float = 32768,
) -> dict[int, float]:
    """Return each capacity's cost in tokens: fixed overhead + length + quadratic attention term."""
    return {
        length: overhead + length + length * length / attention_span
        for length in capacities
    }


def pack(
    docs: DataFrame,
    token_count: Column,
    costs: Mapping[int, float] | None = None,
    pieces_per_shard: int = 4096,
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk with its placement.

    ``token_count`` is each row's length, and ``costs`` maps each allowed sequence length to the
    cost of one sequence. A chunk is the ``n_tokens`` tokens starting at ``doc_offset`` in a
    document of ``doc_tokens`` tokens. It is placed at ``sequence_offset`` in ``sequence_id``, which
    uses ``sequence_tokens`` of its ``capacity``.

    Only documents above the maximum length are split, into full chunks and a remainder; no tokens
    are dropped. A document with a null, negative or zero length yields one row with no sequence.
    Rows with the same id and length, including null ids, are all packed and numbered by ``copy``
    from 0. Ties in length are broken by id. Other columns are ignored, and empty input gives an
    empty result.
    """
    costs = dict(sequence_costs() if costs is None else costs)
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError(
            "give at least one sequence length; lengths and costs must be positive"
        )
    distribute_library()
    chunks = materialize(_split_into_chunks(docs, token_count, max(costs)))
    num_shards = chunks.count() // pieces_per_shard + 1
    id_type = chunks.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, copy long, doc_tokens long, doc_offset long, n_tokens int, "
        "sequence_id long, capacity int, sequence_tokens int, sequence_offset int"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [
                ("n_tokens", "descending"),
                *((c, "ascending") for c in _CHUNK_COLUMNS[:4]),
            ]
        )
        base_id = shard["shard"][0].as_py() << 32
        placements = best_fit_decreasing(shard["n_tokens"].to_pylist(), costs)
        columns = zip(
            *((base_id + bin_id, *placement) for bin_id, *placement in placements)
        )
        packed = shard.select(_CHUNK_COLUMNS)
        for field, values in zip(_PLACEMENT_SCHEMA, columns):
            packed = packed.append_column(field, pa.array(values, field.type))
        return packed

    return (
        chunks.filter(col("n_tokens") > 0)
        .withColumn("shard", pmod(xxhash64(*_CHUNK_COLUMNS), lit(num_shards)))
        .groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .unionByName(chunks.filter(col("n_tokens") == 0), allowMissingColumns=True)
    )


def best_fit_decreasing(
    sizes: list[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int, int]]:
    """Return (bin id, bin capacity, bin fill, offset) per item. ``sizes`` must be descending."""
    prefix_sums = [0, *accumulate(sizes)]
    open_bins: list[tuple[int, int]] = []
    bin_fills: list[int] = []
    placements = []
    total_free = 0

    def estimate_fill(start: int, capacity: int) -> int:
        """Sum the next items that fit, plus smaller gap fillers that open bins cannot absorb."""
        stop = bisect_right(prefix_sums, prefix_sums[start] + capacity) - 1
        used = prefix_sums[stop] - prefix_sums[start]
        filler_start = bisect_left(sizes, used - capacity, lo=stop, key=neg)
        return min(
            capacity,
            used + max(0, prefix_sums[-1] - prefix_sums[filler_start] - total_free),
        )

    for index, size in enumerate(sizes):
        best_fit = bisect_left(open_bins, (size, 0))
        if best_fit < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit)
            total_free -= free_space
        else:
            unit_costs = (
                (cost / estimate_fill(index, c), c)
                for c, cost in costs.items()
                if c >= size
            )
            free_space, bin_id = min(unit_costs)[1], len(bin_fills)
            bin_fills.append(0)
        placements.append((bin_id, bin_fills[bin_id]))
        bin_fills[bin_id] += size
        if free_space - size >= sizes[-1]:
            insort(open_bins, (free_space - size, bin_id))
            total_free += free_space - size

    capacities = [
        min((cost, c) for c, cost in costs.items() if c >= fill)[1]
        for fill in bin_fills
    ]
    return [
        (bin_id, capacities[bin_id], bin_fills[bin_id], offset)
        for bin_id, offset in placements
    ]


def _split_into_chunks(
    docs: DataFrame, token_count: Column, max_length: int
) -> DataFrame:
    """Split documents into chunks. Duplicates are counted and exploded in blocks to avoid skew."""
    length = greatest(token_count.cast("long"), lit(0)).alias("doc_tokens")
    copy_counts = docs.select("doc_id", length).groupBy("doc_id", "doc_tokens").count()
    blocks = copy_counts.withColumn(
        "block", explode(sequence(lit(0), col("count") - 1, lit(_COPIES_PER_BLOCK)))
    ).repartition("doc_id", "doc_tokens", "block")
    last_copy = least(col("block") + _COPIES_PER_BLOCK, col("count")) - 1
    last_token = greatest(col("doc_tokens") - 1, lit(0))
    chunk_size = least(col("doc_tokens") - col("doc_offset"), lit(max_length))
    return (
        blocks.withColumn("copy", explode(sequence("block", last_copy)))
        .withColumn(
            "doc_offset", explode(sequence(lit(0), last_token, lit(max_length)))
        )
        .withColumn("n_tokens", chunk_size.cast("int"))
        .select(*_CHUNK_COLUMNS)
    )
