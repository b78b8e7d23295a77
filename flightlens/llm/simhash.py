"""SimHash near-duplicate detection, matching fingerprints by meet-in-the-middle ball hashing.

Two fingerprints are within Hamming distance ``r`` if and only if some variant lies within
``r // 2`` bits of one and ``r - r // 2`` bits of the other. Each distinct fingerprint therefore
emits its Hamming ball of half the radius, a shuffle co-locates equal variants, and the colliding
pairs are deduplicated, verified and merged into connected components.

A ball of radius 2 has 2,081 variants, far more bytes than most documents. Variants are therefore
partitioned by a linear hash that maps a ball to only a few dozen cells. Only one row per
fingerprint and cell is shuffled, and it is expanded into its variants after the shuffle.

Null, empty and blank texts have fingerprint 0 and are matched like any other. A text shorter than
one shingle is treated as a single shingle. Null ids sort last, so a component id is null only if
the component has no other id. Rows that share an id are grouped independently by their texts. Very
long texts are hashed in full, and a tied vote sets its bit to 0. Empty input gives an empty result.
"""

import math
from collections import defaultdict
from functools import cache, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    row_number,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from flightlens.llm.components import connected_components
from flightlens.llm.partitioning import (
    join_lookup,
    shuffle_partition_count,
    unique_column_name,
    with_group_aggregates,
)
from flightlens.llm.text import document_id, document_key
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
# A task holds one cell in memory at a time. The number of cells scales with the data and does not
# affect the results.
VARIANTS_PER_CELL = 1 << 22
MIN_CELL_BITS = 10

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_BYTE_OFFSETS = 256 * np.arange(8)


def simhash_fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Only ASCII letters
    are lowercased, and shingles are weighted by frequency.
    """
    distribute_library()

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        raw_texts = (text.as_py() or b"" for text in texts.cast(pa.large_binary()))
        return pa.array(
            (_simhash(text, shingle_words) for text in raw_texts), pa.int64()
        )

    return simhash(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id)."""
    members = _assign_components(docs, shingle_words, max_distance)
    groups = with_group_aggregates(
        members, col("root"), col("document"), first=(F.min, "document")
    )
    return groups.select(
        document_id(col("document")).alias("doc_id"),
        "fingerprint",
        document_id(col("first")).alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with all its columns."""
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "copy")
    members = _assign_components(docs, shingle_words, max_distance)
    representatives = members.groupBy("root").agg(F.min("document").alias(key_col))
    # Match the materialized key's type exactly so the join reuses the window's shuffle of the texts.
    join_key = document_key().cast(representatives.schema[key_col].dataType)
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    return (
        docs.withColumns({key_col: join_key, rank_col: _tiebreak_hash(docs)})
        .withColumn(rank_col, row_number().over(dedup_window))
        .filter(col(rank_col) == 1)
        .join(representatives.select(key_col), key_col)
        .drop(key_col, rank_col)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, num_fingerprints: int
) -> DataFrame:
    """Return verified ``(one, other)`` pairs connecting all fingerprints within ``max_distance``.

    Fingerprints that share a variant are linked as a star rather than pairwise, which gives the
    same components. ``num_fingerprints`` may be an upper bound and determines the number of cells.
    """
    distribute_library()
    inner_radius = max_distance // 2
    outer_radius = max_distance - max_distance // 2
    num_variants = num_fingerprints * sum(
        math.comb(FINGERPRINT_BITS, flips) for flips in range(outer_radius + 1)
    )
    cell_bits = max(MIN_CELL_BITS, (num_variants // VARIANTS_PER_CELL).bit_length())
    cell_deltas = explode(lit(sorted(_hamming_ball_masks(outer_radius, cell_bits))))
    cell_assignments = (
        fingerprints.distinct()
        # This small input explodes into many rows, so its partitions must not be coalesced by size.
        .repartition(shuffle_partition_count(fingerprints))
        .select("fingerprint", cell_deltas.alias("step"))
        .select(
            "fingerprint", _cell_id(cell_bits).bitwiseXOR(col("step")).alias("cell")
        )
        .repartition(shuffle_partition_count(fingerprints), "cell")
        .withColumn("step", _cell_id(cell_bits).bitwiseXOR(col("cell")))
    )

    def find_collisions(cell: pa.Table) -> pa.Table:
        return _link_collisions(
            cell,
            _hamming_ball_masks(inner_radius, cell_bits),
            _hamming_ball_masks(outer_radius, cell_bits),
        )

    pairs = cell_assignments.groupBy("cell").applyInArrow(
        find_collisions, "one long, other long"
    )
    distance = bit_count(col("one").bitwiseXOR(col("other")))
    return pairs.distinct().filter(distance <= max_distance)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and component ``root``."""
    fingerprints = materialize(
        docs.select(
            document_key().alias("document"),
            simhash_fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    edges = find_near_duplicate_pairs(
        fingerprints.select("fingerprint"), max_distance, fingerprints.count()
    )
    roots = connected_components(edges).withColumnRenamed("node", "key")
    with_roots = join_lookup(
        fingerprints, col("fingerprint"), roots, col("document"), lit(48)
    )
    return with_roots.withColumn("root", coalesce("root", "fingerprint"))


def _tiebreak_hash(docs: DataFrame) -> Column:
    """Hash all columns but ``text`` as a deterministic tiebreaker for rows with equal id and text."""
    return xxhash64(to_json(struct(docs["*"]).dropFields("text")))


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[start:] for start in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + _BYTE_OFFSETS
    votes = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def _cell_id(cell_bits: int) -> Column:
    """XOR-fold the fingerprint into a cell id, so flipping one of its bits flips one cell bit."""
    shifted = (
        shiftrightunsigned("fingerprint", shift)
        for shift in range(0, FINGERPRINT_BITS, cell_bits)
    )
    return reduce(lambda acc, x: acc.bitwiseXOR(x), shifted).bitwiseAND(
        (1 << cell_bits) - 1
    )


@cache
def _hamming_ball_masks(radius: int, cell_bits: int) -> dict[int, np.ndarray]:
    """Return all masks with at most ``radius`` bits set, grouped by their XOR delta on the cell id."""
    masks_by_delta = defaultdict(list)
    for flips in range(radius + 1):
        for bits in combinations(range(FINGERPRINT_BITS), flips):
            delta = reduce(xor, (1 << bit % cell_bits for bit in bits), 0)
            masks_by_delta[delta].append(sum(1 << bit for bit in bits))
    return {
        delta: np.array(masks, np.uint64).view(np.int64)
        for delta, masks in masks_by_delta.items()
    }


def _generate_variants(cell: pa.Table, masks_by_delta: dict[int, np.ndarray]):
    """Yield batches of the cell's variants, paired with their source fingerprints."""
    fingerprints = cell["fingerprint"].to_numpy()
    deltas = cell["step"].to_numpy()
    for delta, masks in masks_by_delta.items():
        sources = fingerprints[deltas == delta]
        for batch in np.array_split(
            sources, len(sources) * len(masks) // VARIANTS_PER_CELL + 1
        ):
            yield (batch[:, None] ^ masks).ravel(), np.repeat(batch, len(masks))


def _link_collisions(cell: pa.Table, inner_masks: dict, outer_masks: dict) -> pa.Table:
    """Link each variant's source to the smallest fingerprint whose inner ball has that variant."""
    inner_variants, inner_sources = map(
        np.concatenate, zip(*_generate_variants(cell, inner_masks))
    )
    order = np.lexsort((inner_sources, inner_variants))
    inner_variants = inner_variants[order]
    inner_sources = inner_sources[order]
    pair_batches = [np.empty((0, 2), np.int64)]
    for variants, sources in (
        _generate_variants(cell, outer_masks) if len(inner_variants) else ()
    ):
        indices = np.searchsorted(inner_variants, variants).clip(
            max=len(inner_variants) - 1
        )
        is_collision = (inner_variants[indices] == variants) & (
            inner_sources[indices] != sources
        )
        pair_batches.append(
            np.column_stack(
                (inner_sources[indices[is_collision]], sources[is_collision])
            )
        )
    pairs = np.unique(np.sort(np.concatenate(pair_batches), axis=1), axis=0)
    return pa.table({"one": pairs[:, 0].copy(), "other": pairs[:, 1].copy()})
