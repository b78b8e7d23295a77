"""Detect and remove documents that overlap a benchmark, using suffix arrays of the corpus.

Each task splits its documents into shards and builds a suffix array per shard. Every suffix of
every benchmark item is binary-searched in each shard to find its longest exact match and position.
A match counts as contamination if it has ``window`` words, or covers all of a shorter item.

The corpus is not shuffled. The benchmark is broadcast in blocks of ``block_bytes`` plus at most one
item, and each additional block costs one more pass over the corpus. Shard and block sizes do not
affect the results.

A to Z are lowercased, and a word is a run of ASCII letters, digits and non-ASCII characters. Null
and empty texts have no words and match nothing. A very long document forms a single shard, and a
very long item is searched without splitting. Every document row gets a result, regardless of its id
or any duplicates. Items that share an ``item_id`` are reported as one item, and an item with a null
id still matches but is not listed. An empty benchmark matches nothing, and an empty corpus gives an
empty result.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    inline,
    octet_length,
    sort_array,
    struct,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from flightlens.llm.partitioning import (
    split_into_blocks,
    join_lookup,
    unique_column_name,
)
from flightlens.llm.shard_index import ShardIndex, SuffixSearch
from flightlens.llm.text import document_key, let, null_to_empty
from flightlens.llm.word_arrays import (
    SHARD_BYTES,
    WordTokenizer,
    TokenizedTexts,
    concat_ranges,
    shard_slices,
)
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

NGRAM_SIZE = 10
BLOCK_BYTES = 16 << 20
# Items are searched in batches of about this many bytes to bound memory usage.
_SEARCH_BYTES = 1 << 19

_split_words = WordTokenizer(
    bytes(code for code in range(128) if not chr(code).isalnum())
)

_SPAN_TYPE = pa.struct([("first", pa.int64()), ("stop", pa.int64())])
_OVERLAP_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("spans", pa.list_(_SPAN_TYPE)),
        ("item_ids", pa.list_(pa.string())),
    ]
)
_MATCH_SCHEMA = pa.schema(
    [("item_id", pa.string())]
    + [(name, pa.int64()) for name in ("n_words", "item_word", "doc_id", "doc_word")]
)


class _BenchmarkBlock(NamedTuple):
    ids: list[str | None]
    words: TokenizedTexts


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window: int = NGRAM_SIZE
) -> DataFrame:
    """Return the rows, unchanged, whose ``text`` shares no n-gram with any benchmark item."""
    overlap_col = unique_column_name(docs, "overlap")
    annotated_df = with_overlap(docs, benchmark, window, overlap_col)
    return annotated_df.where(F.size(col(overlap_col)["spans"]) == 0).drop(overlap_col)


def with_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    name: str = "overlap",
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Add or replace a struct column describing each document's overlap with the benchmark.

    The benchmark needs ``item_id`` and ``text`` columns. The struct holds the document's
    ``n_words``, the maximal ``spans`` of matched words (zero-based, from ``first`` to ``stop``
    exclusive), and the matched ``item_ids`` as sorted strings.
    """

    def compute_overlap(block: Broadcast) -> Column:
        @arrow_udf(from_arrow_type(_OVERLAP_TYPE))
        def search_shards(texts: pa.Array) -> pa.Array:
            shard_results = (
                _find_overlaps(texts[rows], block.value, window)
                for rows in shard_slices(texts, shard_bytes)
            )
            return pa.array(
                [overlap for shard in shard_results for overlap in shard], _OVERLAP_TYPE
            )

        return search_shards(col("text").cast("binary"))

    def find_hits(block: Broadcast) -> DataFrame:
        overlaps_df = docs.select(
            document_key().alias("key"), inline(array(compute_overlap(block)))
        )
        return overlaps_df.where(F.size("spans") > 0)

    leading_hits, last_block = _search_leading_blocks(benchmark, block_bytes, find_hits)
    # Wrap the UDF in a generator (explode) so that filters on its result do not re-evaluate it.
    annotated_df = docs.withColumn(name, explode(array(compute_overlap(last_block))))
    return (
        _merge_hits(annotated_df, name, reduce(DataFrame.union, leading_hits))
        if leading_hits
        else annotated_df
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    block_bytes: int = BLOCK_BYTES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the longest exact match for each ``item_id`` that shares a word with the corpus.

    The match is ``n_words`` long and starts at ``item_word`` in the item and ``doc_word`` in
    ``doc_id``. Ties are broken by ascending ``item_word``, ``doc_id`` (nulls first) and
    ``doc_word``.
    """
    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))

    def select_longest(matches_df: DataFrame) -> DataFrame:
        sort_key = struct(
            (-col("n_words")).alias("shortness"), *_MATCH_SCHEMA.names[1:]
        )
        longest_df = matches_df.groupBy("item_id").agg(F.min(sort_key).alias("best"))
        return longest_df.select("item_id", "best.*").drop("shortness")

    def find_matches(block: Broadcast) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows in shard_slices(batch["text"], shard_bytes):
                    shard = batch[rows].sort_by("doc_id", null_placement="at_start")
                    yield pa.RecordBatch.from_pylist(
                        list(_find_longest_in_shard(shard, block.value)), _MATCH_SCHEMA
                    )

        return select_longest(
            texts_df.mapInArrow(search_shards, from_arrow_schema(_MATCH_SCHEMA))
        )

    leading_matches, last_block = _search_leading_blocks(
        benchmark.dropna(subset="item_id"), block_bytes, find_matches
    )
    return select_longest(
        reduce(DataFrame.union, leading_matches, find_matches(last_block))
    )


def _search_leading_blocks(
    benchmark: DataFrame, block_bytes: int, search_fn: Callable[[Broadcast], DataFrame]
) -> tuple[list[DataFrame], Broadcast]:
    """Return materialized search results for all but the last block, and the last block itself.

    Only one block is held in memory at a time.
    """
    distribute_library()
    items_df = benchmark.select(
        col("item_id").cast("string"),
        null_to_empty("text").cast("binary").alias("text"),
    ).distinct()
    blocks_df, block_ids = split_into_blocks(
        items_df, items_df.columns, 64 + octet_length("text"), block_bytes
    )

    def broadcast_block(block_id: int) -> Broadcast:
        block = blocks_df.where(col("block") == block_id).toArrow()
        ids, texts = (block[column].combine_chunks() for column in items_df.columns)
        batches = [
            _BenchmarkBlock(ids[r].to_pylist(), _split_words(texts[r]))
            for r in shard_slices(texts, _SEARCH_BYTES)
        ]
        return benchmark.sparkSession.sparkContext.broadcast(batches)

    results = []
    for block in map(broadcast_block, block_ids[:-1]):
        results.append(materialize(search_fn(block)))
        block.destroy()
    return results, broadcast_block(max(block_ids, default=0))


def _find_overlaps(
    texts: pa.Array, block: list[_BenchmarkBlock], window: int
) -> Iterator[tuple]:
    words = _split_words(texts)
    index = ShardIndex(words.symbols)
    doc_indices = words.owners()
    match_ends = np.zeros(len(words.symbols), np.int64)
    item_ids_by_doc = defaultdict(set)
    for items in block:
        search = SuffixSearch(index, items.words.spelled_in(words.vocabulary))
        item_indices = items.words.owners()
        min_lengths = np.clip(np.diff(items.words.bounds) - 1, 1, window)[item_indices]
        match_starts = np.flatnonzero(search.longest().lengths >= min_lengths)
        # Identical n-grams share a suffix array range, so deduplicate to locate each only once.
        (lengths, range_starts, range_stops), ngram_ids = np.unique(
            np.stack(search.longest(match_starts, min_lengths[match_starts])),
            axis=1,
            return_inverse=True,
        )
        item_ids_by_ngram = defaultdict(set)
        for ngram_id, item_idx in zip(
            ngram_ids.ravel().tolist(), item_indices[match_starts].tolist()
        ):
            item_ids_by_ngram[ngram_id].add(items.ids[item_idx])
        positions = index.order[concat_ranges(range_starts, range_stops)]
        hit_ngram_ids = np.repeat(np.arange(len(lengths)), range_stops - range_starts)
        np.maximum.at(match_ends, positions, positions + lengths[hit_ngram_ids])
        for doc_idx, ngram_id in set(
            zip(doc_indices[positions].tolist(), hit_ngram_ids.tolist())
        ):
            item_ids_by_doc[doc_idx] |= item_ids_by_ngram[ngram_id]

    is_hit = np.maximum.accumulate(match_ends) > np.arange(len(match_ends))
    spans_by_doc = defaultdict(list)
    for span in np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2):
        doc_idx = int(doc_indices[span[0]])
        spans_by_doc[doc_idx].append(tuple(span - words.bounds[doc_idx]))
    for doc_idx, size in enumerate(np.diff(words.bounds).tolist()):
        yield size - 1, spans_by_doc[doc_idx], sorted(item_ids_by_doc[doc_idx] - {None})


def _find_longest_in_shard(
    docs: pa.RecordBatch, block: list[_BenchmarkBlock]
) -> Iterator[dict]:
    """Yield each item's longest match in a shard. ``docs`` must be sorted by ``doc_id``."""
    words = _split_words(docs["text"])
    index = ShardIndex(words.symbols)
    doc_indices = words.owners()
    for item_ids, item_words in block:
        matches = SuffixSearch(index, item_words.spelled_in(words.vocabulary)).longest()
        for item_id, start, stop in zip(
            item_ids, item_words.bounds, item_words.bounds[1:]
        ):
            best_idx = start + matches.lengths[start:stop].argmax()
            if matches.lengths[best_idx]:
                position = index.order[
                    matches.firsts[best_idx] : matches.stops[best_idx]
                ].min()
                location = (
                    docs["doc_id"][doc_indices[position]].as_py(),
                    position - words.bounds[doc_indices[position]],
                )
                yield dict(
                    zip(
                        _MATCH_SCHEMA.names,
                        (
                            item_id,
                            matches.lengths[best_idx],
                            best_idx - start,
                            *location,
                        ),
                    )
                )


def _merge_hits(
    annotated_df: DataFrame, overlap_col: str, hits_df: DataFrame
) -> DataFrame:
    """Merge hits from earlier passes (one per document and pass) into the overlap column."""
    earlier_col = unique_column_name(annotated_df, "earlier")
    fields = ("spans", "item_ids")
    collected_hits = struct(
        *(flatten(collect_set(field)).alias(field) for field in fields)
    )
    doc_hits_df = materialize(
        hits_df.groupBy("key").agg(collected_hits.alias(earlier_col))
    )
    row_bytes = 96 + 32 * (
        F.size(col(earlier_col)["spans"]) + F.size(col(earlier_col)["item_ids"])
    )
    spans, item_ids = (
        concat(col(overlap_col)[field], coalesce(col(earlier_col)[field], array()))
        for field in fields
    )
    merged_overlap = struct(
        col(overlap_col)["n_words"].alias("n_words"),
        _merge_spans(spans).alias("spans"),
        sort_array(array_distinct(item_ids)).alias("item_ids"),
    )
    joined_df = join_lookup(
        annotated_df, document_key(), doc_hits_df, col("doc_id"), row_bytes
    )
    return joined_df.withColumn(overlap_col, merged_overlap).drop(earlier_col)


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans.

    Starts and stops are sorted independently. A gap occurs where a start exceeds the previous stop.
    """

    def pair_endpoints(endpoints: Column) -> Column:
        starts, stops = endpoints[0], endpoints[1]
        return zip_with(
            F.filter(
                starts, lambda start, i: ~(start <= get(stops, i - 1)).eqNullSafe(True)
            ),
            F.filter(
                stops, lambda stop, i: ~(stop >= get(starts, i + 1)).eqNullSafe(True)
            ),
            lambda start, stop: struct(start.alias("first"), stop.alias("stop")),
        )

    return let(
        array(sort_array(spans["first"]), sort_array(spans["stop"])), pair_endpoints
    )
