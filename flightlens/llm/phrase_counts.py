"""Exact counting of all frequent phrases in a corpus, using broadcast double-array tries.

Candidates are pruned with the Apriori property: a phrase can be frequent only if its prefix (all
but the last word), its suffix (all but the first) and its hash bucket are frequent. Bucket counts
are aggregated for unigrams, then bigrams, then longer phrases, and the phrases that pass are
emitted as candidate strings.

The candidates are stored in size-bounded tries, each of which is broadcast. Within a corpus shard,
the trie is traversed from all word positions at once, one word per level. The visited states are
bin-counted, and Spark sums the counts across shards. This takes four passes over the corpus plus
one per trie. The texts are never shuffled, and bucket, shard and trie sizes do not affect results.
"""

import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    coalesce,
    col,
    expr,
    lit,
    make_valid_utf8,
    octet_length,
    shiftright,
    split,
)

from flightlens.llm.double_array import DEAD, ROOT, DoubleArrayTrie
from flightlens.llm.partitioning import split_into_blocks, salt_bucket_count
from flightlens.llm.word_arrays import (
    END_SYMBOL,
    SHARD_BYTES,
    WordTokenizer,
    TokenizedTexts,
    hash_words,
    lookup_word_ids,
    shard_slices,
)
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"

_split_words = WordTokenizer(between_words=b" \t", between_pieces=b".,;:!?\n\x0b\x0c\r")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROPOSAL = ["lang", "phrase", "bucket"]
_COUNTED = ["position", "count"]
# Each task's counts are shuffled as one dense vector, split into rows of this length.
_COUNTS_PER_ROW = 256


@dataclass(frozen=True)
class CountingLimits:
    """Size limits that bound memory usage.

    A trie holds up to ``trie_bytes`` of candidates, at 64 bytes each plus their text. Tasks receive
    the frequent buckets as a bitmap filter of ``2 ** sieve_bits`` bits. A saturated bitmap yields
    more false positives, which a semi join with the frequent buckets then removes.
    """

    trie_bytes: int = 32 << 20
    shard_bytes: int = SHARD_BYTES
    bucket_bits: int = 40
    sieve_bits: int = 26


class _Shard(NamedTuple):
    langs: pa.Array
    words: TokenizedTexts


@dataclass(frozen=True, eq=False)
class _BucketFilter:
    """Bitmap of potentially frequent hash buckets, for phrases of up to ``depth`` words."""

    bits: np.ndarray
    depth: int
    limits: CountingLimits

    def occurrences(
        self, shard: _Shard, max_words: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start positions and buckets of candidate phrases for each length from 1."""
        symbols = shard.words.symbols
        word_hashes = hash_words(shard.words.vocabulary)
        starts = np.flatnonzero(symbols != END_SYMBOL)
        hashes = (
            hash_words(shard.langs)[shard.words.owners()[starts]] * _HASH_MULTIPLIER
        )
        for length in range(1, max_words + 1):
            hashes = (
                hashes ^ word_hashes[symbols[starts + length - 1]]
            ) * _HASH_MULTIPLIER
            buckets = (hashes >> np.uint64(64 - self.limits.bucket_bits)).view(np.int64)
            if length <= self.depth:
                bit_indices = buckets & ((1 << self.limits.sieve_bits) - 1)
                hits = np.flatnonzero(
                    (self.bits[bit_indices >> 6] >> (bit_indices & 63)) & 1
                )
                starts = starts[hits]
                hashes = hashes[hits]
                buckets = buckets[hits]
            yield starts, buckets
            extendable = np.flatnonzero(np.diff(starts) == 1)
            starts = starts[extendable]
            hashes = hashes[extendable]


def count_phrases(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases occurring at least ``min_count`` times.

    Phrases have up to ``max_words`` words, joined by spaces, and their occurrences may overlap. The
    empty phrase occurs once per word, so its count is the language's total word count.
    """
    distribute_library()
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    text = make_valid_utf8("text")
    texts = docs.select(
        lang.cast("binary").alias("lang"), text.cast("binary").alias("text")
    )
    row_bytes = 64 + octet_length("lang") + octet_length("phrase")
    raw_candidates = _generate_candidates(texts, min_count, max_words, limits)
    candidates, block_ids = split_into_blocks(
        raw_candidates, ["lang", "phrase"], row_bytes, limits.trie_bytes
    )
    path = array_prepend(array_remove(split("phrase", " "), ""), col("lang"))
    tries = materialize(
        candidates.select("block", "position", path.cast("array<binary>").alias("path"))
        .groupBy("block")
        .applyInArrow(_build_pickled_trie, "block long, trie binary")
    )
    counts = candidates.select("position", lit(0).cast("long").alias("count")).limit(0)
    for block_id in block_ids:
        pickled_trie = tries.filter(col("block") == block_id).first()["trie"]
        counts = counts.union(
            _count_candidates(texts, bytes(pickled_trie), min_count, limits)
        )
    return materialize(
        candidates.join(counts, "position").select("lang", "phrase", "count")
    )


def _iter_shards(
    batches: Iterator[pa.RecordBatch], limits: CountingLimits
) -> Iterator[_Shard]:
    for batch in batches:
        for row_slice in shard_slices(batch["text"], limits.shard_bytes):
            yield _Shard(
                batch["lang"][row_slice], _split_words(batch["text"][row_slice])
            )


def _generate_candidates(
    texts: DataFrame, min_count: int, max_words: int, limits: CountingLimits
) -> DataFrame:
    """Return ``lang`` and ``phrase`` for a superset of the frequent phrases."""
    bucket_filter = _BucketFilter(
        np.zeros(1 << limits.sieve_bits - 6, np.int64), 0, limits
    )
    bucket_dfs = []
    # Few longer phrases consist only of frequent bigrams, so one pass covers all remaining lengths.
    for depth in sorted({1, min(2, max_words), max_words}):
        bucket_dfs.append(
            _find_frequent_buckets(texts, bucket_filter, depth, min_count)
        )
        bucket_filter = _BucketFilter(
            bucket_filter.bits | _build_bitmap(bucket_dfs[-1], limits.sieve_bits),
            depth,
            limits,
        )
    filter_bc = texts.sparkSession.sparkContext.broadcast(bucket_filter)
    num_slices = salt_bucket_count(texts)

    # Nearly every task sees every frequent phrase, so shuffle candidates as arrays per hash slice.
    def emit_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_phrases = (
            _distinct_phrases(shard, filter_bc.value)
            for shard in _iter_shards(batches, limits)
        )
        for batch in _deduplicate_candidates(
            chain.from_iterable(shard_phrases), limits
        ):
            slice_ids = batch["bucket"].to_numpy() % num_slices
            unique_ids, sizes = np.unique(slice_ids, return_counts=True)
            offsets, sorted_batch = np.cumsum([0, *sizes]), batch.take(
                np.argsort(slice_ids)
            )
            list_columns = [
                pa.ListArray.from_arrays(offsets, column)
                for column in sorted_batch.columns
            ]
            yield pa.record_batch([unique_ids, *list_columns], ["slice", *_PROPOSAL])

    def merge_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flattened = (
            pa.record_batch([c.flatten() for c in b.columns[1:]], _PROPOSAL)
            for b in batches
        )
        return _deduplicate_candidates(flattened, limits)

    shuffle_schema = (
        "slice long, langs array<binary>, phrases array<binary>, buckets array<long>"
    )
    phrases = materialize(
        texts.mapInArrow(emit_candidates, shuffle_schema)
        .repartition("slice")
        .mapInArrow(merge_candidates, "lang binary, phrase binary, bucket long")
        .distinct()
        .join(reduce(DataFrame.union, bucket_dfs), "bucket", "left_semi")
        .select(col("lang").cast("string"), col("phrase").cast("string"))
    )
    filter_bc.destroy()
    return phrases.union(phrases.select("lang", lit("")).distinct())


def _find_frequent_buckets(
    texts: DataFrame, bucket_filter: _BucketFilter, depth: int, min_count: int
) -> DataFrame:
    """Return the frequent buckets for phrases of ``bucket_filter.depth + 1`` to ``depth`` words."""
    filter_bc = texts.sparkSession.sparkContext.broadcast(bucket_filter)
    filter_depth = bucket_filter.depth
    limits = bucket_filter.limits

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_shards(batches, limits):
            buckets_by_length = [
                buckets for _, buckets in filter_bc.value.occurrences(shard, depth)
            ]
            bucket_counts = np.unique(
                np.concatenate(buckets_by_length[filter_depth:]), return_counts=True
            )
            yield pa.record_batch(list(bucket_counts), ["bucket", "count"])

    totals = (
        texts.mapInArrow(count_buckets, "bucket long, count long")
        .groupBy("bucket")
        .sum("count")
    )
    frequent_buckets = materialize(
        totals.filter(col("sum(count)") >= min_count).select("bucket")
    )
    filter_bc.destroy()
    return frequent_buckets


def _build_bitmap(buckets: DataFrame, filter_bits: int) -> np.ndarray:
    """Build the bucket bitmap in Spark, so the driver collects at most one row per 64 bits."""
    by_cell = buckets.groupBy(
        shiftright(col("bucket") % (1 << filter_bits), 6).alias("cell")
    )
    cell_masks = by_cell.agg(
        expr("bit_or(shiftleft(1L, int(bucket % 64)))").alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << filter_bits - 6, np.int64)
    bitmap[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return bitmap


def _distinct_phrases(
    shard: _Shard, bucket_filter: _BucketFilter
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's distinct candidates, compared by word so that hash collisions drop none."""
    vocabulary = shard.words.vocabulary.cast(pa.binary())
    symbols = shard.words.symbols
    doc_indices = shard.words.owners()
    prefix_ids = (
        shard.langs.dictionary_encode().indices.to_numpy().astype(np.int64)[doc_indices]
    )
    for last_offset, (starts, buckets) in enumerate(
        bucket_filter.occurrences(shard, bucket_filter.depth)
    ):
        encoded = pc.dictionary_encode(
            prefix_ids[starts] * len(vocabulary) + symbols[starts + last_offset]
        )
        prefix_ids[starts] = encoded.indices.to_numpy()
        unique_indices = _representative_indices(encoded)
        positions = starts[unique_indices]
        words = (
            vocabulary.take(symbols[positions + offset])
            for offset in range(last_offset + 1)
        )
        phrases = pc.binary_join_element_wise(*words, b" ")
        yield pa.record_batch(
            [
                shard.langs.take(doc_indices[positions]),
                phrases,
                buckets[unique_indices],
            ],
            _PROPOSAL,
        )


def _deduplicate_candidates(
    batches: Iterator[pa.RecordBatch], limits: CountingLimits
) -> Iterator[pa.RecordBatch]:
    """Deduplicate candidates in a buffer of half of ``trie_bytes``. Some duplicates may remain."""

    def deduplicate_buffer() -> pa.RecordBatch:
        rows = pa.concat_batches(buffer)
        keys = pc.binary_join_element_wise(rows["phrase"], rows["lang"], b"\n")
        return rows.take(_representative_indices(keys.dictionary_encode()))

    buffer: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if 2 * sum(b.nbytes for b in buffer) > limits.trie_bytes:
            buffer = [deduplicate_buffer()]
            if 3 * buffer[0].nbytes > limits.trie_bytes:
                yield buffer.pop()
    if buffer:
        yield deduplicate_buffer()


def _representative_indices(encoded: pa.DictionaryArray) -> np.ndarray:
    """Return the index of one occurrence of each distinct value."""
    indices = np.empty(len(encoded.dictionary), np.int64)
    indices[encoded.indices.to_numpy()] = np.arange(len(encoded))
    return indices


def _build_pickled_trie(block: pa.Table) -> pa.Table:
    trie_and_positions = (
        DoubleArrayTrie.of(block["path"].combine_chunks()),
        block["position"].to_numpy(),
    )
    return pa.table(
        {"block": block["block"][:1], "trie": [pickle.dumps(trie_and_positions)]}
    )


def _count_candidates(
    texts: DataFrame, pickled_trie: bytes, min_count: int, limits: CountingLimits
) -> DataFrame:
    """Return ``position`` and ``count`` for the candidates in one trie that reach ``min_count``."""
    trie_bc = texts.sparkSession.sparkContext.broadcast(pickle.loads(pickled_trie))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, positions = trie_bc.value
        counts = np.zeros(len(positions), np.int64)
        for shard in _iter_shards(batches, limits):
            counts += np.bincount(
                _visited_states(trie, shard), minlength=len(trie.base)
            )[trie.accepting]
        offsets = np.arange(0, len(counts), _COUNTS_PER_ROW)
        yield pa.record_batch(
            {"first": offsets, "counts": np.split(counts, offsets[1:])}
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(int)
        for batch in batches:
            for offset, counts in zip(batch["first"].to_pylist(), batch["counts"]):
                totals[offset] += counts.values.to_numpy()
        for offset, counts in totals.items():
            frequent_indices = np.flatnonzero(counts >= min_count)
            yield pa.record_batch(
                [trie_bc.value[1][offset + frequent_indices], counts[frequent_indices]],
                _COUNTED,
            )

    partial_counts = texts.mapInArrow(
        count_partition, "first long, counts array<long>"
    ).repartition("first")
    frequent_counts = materialize(
        partial_counts.mapInArrow(merge_counts, "position long, count long")
    )
    trie_bc.destroy()
    return frequent_counts


def _visited_states(trie: DoubleArrayTrie, shard: _Shard) -> np.ndarray:
    """Return the trie states visited from every word position. Paths start with the language."""
    word_ids = shard.words.spelled_in(trie.alphabet)
    lang_ids = lookup_word_ids(trie.alphabet, shard.langs)
    lang_states = trie.advance(np.full(len(lang_ids), ROOT), lang_ids)
    positions = np.flatnonzero(shard.words.symbols != END_SYMBOL)
    states = lang_states[shard.words.owners()[positions]]
    visited = []
    while True:
        active = np.flatnonzero(states != DEAD)
        positions = positions[active]
        states = states[active]
        visited.append(states)
        if not len(states):
            return np.concatenate(visited)
        positions, states = positions + 1, trie.advance(states, word_ids[positions])
