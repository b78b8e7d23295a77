"""Train word vectors with random indexing and pool them into one vector per document.

Each token has a sparse index vector with a few +1/-1 entries derived from its hash. Its context
vector is the sum of its neighbours' index vectors over the whole corpus. Context vectors are stored
one per token, so the table grows with the vocabulary. For pooling, the most frequent tokens are
broadcast up to the session's broadcast limit and the rest are joined. All sums are integers, so
results do not depend on that limit or on the partitioning.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, batched, groupby, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    transform,
    zip_with,
)

from flightlens.llm.partitioning import (
    broadcast_limit,
    shuffle_partition_count,
    salt_bucket_count,
)
from flightlens.llm.text import document_key
from flightlens.llm.worker_memory import releasing_memory
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

NONZEROS = 4
# Context vectors are scaled to this L2 norm and quantized to int8.
QUANTIZATION_SCALE = 127
# Texts are processed in chunks of about this many bytes; a single text is never split.
_CHUNK_BYTES = 1 << 18
# Number of chunks that a task pre-aggregates before emitting partial sums.
_CHUNKS_PER_GROUP = 64
_CODEC = pa.Codec("zstd", 1)
_HASH_BASE = 0x9E3779B97F4A7C15

# A token is a run of letters, digits or punctuation. Non-ASCII bytes count as letters.
_SPACE, _LETTER, _DIGIT, _MARK = range(4)
_BYTE_KIND = np.array(
    [
        (
            _SPACE
            if b.isspace()
            else _DIGIT if b.isdigit() else _LETTER if b.isalpha() else _MARK
        )
        for b in (bytes([code]) for code in range(128))
    ]
    + [_LETTER] * 128,
    np.uint8,
)

# Distinct token hashes, and one row per token holding its count followed by its context sum.
_ContextSums = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class WordVectors:
    """A materialized table of ``token`` hashes with their ``count`` and context ``vector``."""

    table: DataFrame
    dimensions: int

    @property
    def pooled_width(self) -> int:
        return 3 * self.dimensions

    def pool(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``document`` key and its pooled feature vector, ``inputs``.

        ``inputs`` concatenates three sums, each divided by the token count: the index vectors, the
        magnitudes of the distinct index vectors (low for repetitive text), and the context vectors.
        """
        distribute_library()
        dimensions = self.dimensions
        is_frequent = self._is_frequent()
        frequent = self.table.filter(is_frequent).toArrow().sort_by("token")
        vectors = (
            frequent["vector"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, dimensions)
        )
        vocab_bc = docs.sparkSession.sparkContext.broadcast(
            (frequent["token"].to_numpy(), vectors)
        )

        @arrow_udf("n long, own array<int>, around array<long>, rare array<long>")
        @releasing_memory
        def sum_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    [
                        _pool_vectors(*chunk, *vocab_bc.value)
                        for chunk in _tokenize_chunks(texts)
                    ]
                )

        sums = docs.select(
            document_key().alias("document"), sum_vectors("text").alias("sums")
        )
        # The row ID is only a join key for this materialized table; results do not depend on it.
        row_id = monotonically_increasing_id().alias("number")
        sums = materialize(sums.select("document", "sums.*", row_id))
        # Frequent tokens were resolved through the broadcast, so this join has no hot keys.
        rare_sums = (
            sums.select("number", explode("rare").alias("token"))
            .join(self.table.filter(~is_frequent), "token")
            .repartition("number")
            .groupBy("number")
            .agg(
                array([F.sum(col("vector")[i]) for i in range(dimensions)]).alias(
                    "rest"
                )
            )
        )
        token_count = greatest("n", lit(1))
        index_mean = transform("own", lambda total: total / token_count)
        context_sum = zip_with("around", "rest", lambda frequent, rare: frequent + rare)
        context_mean = transform(
            coalesce(context_sum, "around"),
            lambda total: total / QUANTIZATION_SCALE / token_count,
        )
        inputs = concat(index_mean, context_mean).cast("array<float>").alias("inputs")
        return sums.join(rare_sums, "number", "left").select("document", inputs)

    def _is_frequent(self) -> Column:
        """Return a predicate for the top frequency buckets that fit within the broadcast limit."""
        bucket = floor(4 * log2("count"))
        bucket_counts = sorted(
            self.table.groupBy(bucket).agg(count("*")).collect(), reverse=True
        )
        cumulative_bytes = accumulate(
            n_tokens * (8 + self.dimensions) for _, n_tokens in bucket_counts
        )
        limit = broadcast_limit(self.table)
        return bucket > next(
            (
                cutoff
                for (cutoff, _), size in zip(bucket_counts, cumulative_bytes)
                if size > limit
            ),
            -1,
        )


def fit_word_vectors(
    docs: DataFrame, dimensions: int = 24, window: int = 2
) -> WordVectors:
    """Fit context vectors on each full ``text``, using ``window`` tokens on either side.

    Each task pre-aggregates its own texts. The partial sums are shuffled as one compressed block
    per vocabulary slice, and the merge step holds only one slice in memory at a time.
    """
    distribute_library()
    n_slices = salt_bucket_count(docs)

    @releasing_memory
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk for batch in batches for chunk in _tokenize_chunks(batch["text"])
        )
        for chunk_group in batched(chunks, _CHUNKS_PER_GROUP):
            tokens, sums = _compute_context_sums(chunk_group, dimensions, window)
            # Tokens are sorted, so each slice is a contiguous range.
            slice_ids, offsets = np.unique(
                (tokens >> 32) * n_slices >> 32, return_index=True
            )
            blocks = map(
                _packed, np.split(tokens, offsets)[1:], np.split(sums, offsets)[1:]
            )
            columns = [
                slice_ids,
                np.diff(offsets, append=len(tokens)),
                pa.array(blocks, pa.binary()),
            ]
            yield pa.record_batch(columns, ["slice", "size", "block"])

    @releasing_memory
    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, blocks in groupby(rows, lambda row: row["slice"]):
            partials = (
                _unpack_sums(row["block"], row["size"], dimensions) for row in blocks
            )
            merged: list[_ContextSums] = []
            for partial_group in batched(partials, _CHUNKS_PER_GROUP):
                merged = [_merge_sums([*merged, *partial_group])]
            tokens, sums = merged[0]
            norms = np.maximum(np.linalg.norm(sums[:, 1:], axis=1, keepdims=True), 1)
            vectors = np.rint(QUANTIZATION_SCALE * sums[:, 1:] / norms).astype(np.int8)
            yield pa.record_batch(
                [tokens, sums[:, 0], _to_list_array(vectors)],
                ["token", "count", "vector"],
            )

    partial_sums = docs.select("text").mapInArrow(
        compute_partial_sums, "slice long, size long, block binary"
    )
    partitioned = partial_sums.repartition(
        shuffle_partition_count(docs), "slice"
    ).sortWithinPartitions("slice")
    table = partitioned.mapInArrow(
        merge_partial_sums, "token long, count long, vector array<byte>"
    )
    return WordVectors(materialize(table), dimensions)


def _compute_context_sums(
    chunks: Sequence[tuple], dimensions: int, window: int
) -> _ContextSums:
    tokens, all_token_ids = _unique_with_inverse(
        np.concatenate([hashes for hashes, *_ in chunks])
    )
    sums = np.zeros((len(tokens), 1 + dimensions), np.int32)
    width = 1 + dimensions
    sums[:, 0] = np.bincount(all_token_ids)
    chunk_ends = np.cumsum([len(hashes) for hashes, *_ in chunks])
    for (hashes, text_ids, _), token_ids in zip(
        chunks, np.split(all_token_ids, chunk_ends)
    ):
        columns, signs = _hashes_to_index_vectors(hashes, dimensions)
        row_offsets = token_ids.astype(np.int64) * width + 1
        for distance in range(1, window + 1):
            left = slice(None, -distance)
            right = slice(distance, None)
            same_text = text_ids[left] == text_ids[right]
            for (target, context), k in product(
                permutations((left, right)), range(NONZEROS)
            ):
                flat_indices = row_offsets[target] + columns[k, context]
                np.add.at(sums.ravel(), flat_indices, signs[k, context] * same_text)
    order = np.argsort(tokens)
    return tokens[order], sums.take(order, 0)


def _merge_sums(partials: Sequence[_ContextSums]) -> _ContextSums:
    tokens, token_ids = _unique_with_inverse(
        np.concatenate([tokens for tokens, _ in partials])
    )
    total = np.zeros((len(tokens), partials[0][1].shape[1]), np.int64)
    for (_, sums), rows in zip(
        partials, np.split(token_ids, np.cumsum([len(t) for t, _ in partials]))
    ):
        total[rows] += sums
    return tokens, total


def _packed(tokens: np.ndarray, sums: np.ndarray) -> bytes:
    """Compress tokens and sums. Most sums fit one byte, so the mostly zero rest is stored apart."""
    low = sums.astype(np.int8)
    return _CODEC.compress(
        b"".join(map(np.ravel, (tokens, sums - low, low))), asbytes=True
    )


def _unpack_sums(block: bytes, n_tokens: int, dimensions: int) -> _ContextSums:
    shape = (n_tokens, 1 + dimensions)
    layout = np.dtype(
        [("tokens", "i8", (n_tokens,)), ("high", "i4", shape), ("low", "i1", shape)]
    )
    (fields,) = np.frombuffer(_CODEC.decompress(block, layout.itemsize), layout)
    return fields["tokens"], fields["high"] + fields["low"]


def _pool_vectors(
    hashes: np.ndarray,
    text_ids: np.ndarray,
    n_texts: int,
    vocab: np.ndarray,
    vectors: np.ndarray,
) -> pa.StructArray:
    """Return the vector sums of each text in a chunk, and its ``rare`` tokens not in ``vocab``."""
    dimensions = vectors.shape[1]

    def text_offsets(sorted_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(sorted_ids, np.arange(n_texts + 1))

    tokens, token_ids = np.unique(hashes.view(np.int64), return_inverse=True)
    pairs, counts = np.unique((text_ids << 32) | token_ids, return_counts=True)
    pair_text_ids = pairs >> 32
    pair_token_ids = pairs & 0xFFFFFFFF
    columns, signs = _hashes_to_index_vectors(tokens[pair_token_ids], dimensions)
    flat_indices = (pair_text_ids * dimensions + columns).ravel()
    size = n_texts * dimensions
    sums = [
        np.bincount(flat_indices, weights, size)
        for weights in ((signs * counts).ravel(), None)
    ]
    index_sums = np.hstack([total.reshape(n_texts, -1) for total in sums]).astype(
        np.int32
    )

    vocab_indices = np.searchsorted(vocab, tokens)
    in_vocab = (np.searchsorted(vocab, tokens, "right") > vocab_indices)[token_ids]
    rows_by_text = np.split(
        vocab_indices[token_ids[in_vocab]], text_offsets(text_ids[in_vocab])[1:-1]
    )
    context_sums = np.array(
        [np.ones(len(rows)) @ vectors.take(rows, 0) for rows in rows_by_text], np.int64
    )
    rare_tokens = pa.ListArray.from_arrays(
        text_offsets(text_ids[~in_vocab]), tokens[token_ids[~in_vocab]]
    )
    fields = [
        np.diff(text_offsets(text_ids)),
        _to_list_array(index_sums),
        _to_list_array(context_sums),
        rare_tokens,
    ]
    return pa.StructArray.from_arrays(fields, ["n", "own", "around", "rare"])


def _unique_with_inverse(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes as signed integers, and each input's index into them."""
    encoded = pa.array(hashes.view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def _to_list_array(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
    )


def _tokenize_chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield the token hashes, each token's text index and the number of texts for each chunk."""
    chunk, chunk_bytes = [], 0
    for position, text in enumerate(texts.cast(pa.large_binary()), start=1):
        chunk.append(text.as_py() or b"")
        chunk_bytes += len(chunk[-1]) + 1
        if chunk_bytes >= _CHUNK_BYTES or position == len(texts):
            yield *_hash_tokens(chunk), len(chunk)
            chunk, chunk_bytes = [], 0


def _hash_tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Compute a polynomial hash per token, mixed so that all 64 bits depend on every byte."""
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    kinds = _BYTE_KIND[data]
    starts = np.flatnonzero(np.concatenate(([True], kinds[1:] != kinds[:-1])))
    lengths = np.diff(starts, append=len(data))
    powers = np.cumprod(np.full(lengths.max(), _HASH_BASE, np.uint64))
    terms = powers[np.arange(len(data)) - np.repeat(starts, lengths)]
    terms *= data
    is_token = kinds[starts] != _SPACE
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    text_ids = np.searchsorted(text_ends, starts[is_token], side="right")
    return _mix_bits(np.add.reduceat(terms, starts)[is_token]), text_ids


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(32))


def _hashes_to_index_vectors(
    hashes: np.ndarray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns and signs of the nonzero entries, one row per 16 bits of the hashes."""
    hash_parts = hashes.view("<u2").reshape(-1, NONZEROS).T.astype(np.int32, order="C")
    return (hash_parts >> 1) * dimensions >> 15, (hash_parts & 1) * 2 - 1
