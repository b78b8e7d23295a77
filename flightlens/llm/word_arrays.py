"""Tokenize texts into flat arrays of word ids for operators that process whole shards with NumPy."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Sentinel that terminates each text and text segment, and also marks out-of-vocabulary words.
END_SYMBOL = -1
SHARD_BYTES = 4 << 20


class TokenizedTexts(NamedTuple):
    """Texts encoded as ``vocabulary`` indices. Text n is ``symbols[bounds[n]:bounds[n + 1]]``."""

    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each symbol belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Re-encode the symbols as indices into another vocabulary."""
        return np.append(
            lookup_word_ids(vocabulary, self.vocabulary), np.int32(END_SYMBOL)
        )[self.symbols]


class WordTokenizer:
    """Lowercases ASCII letters and splits on delimiters, which must include space and line feed."""

    def __init__(self, between_words: bytes, between_pieces: bytes = b""):
        replacements = b" " * len(between_words) + b"\n" * len(between_pieces)
        self._table = bytes.maketrans(
            between_words + between_pieces, replacements
        ).lower()

    def __call__(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize binary texts into words. Null texts have no words."""
        normalized = [
            (text or b"").translate(self._table) for text in texts.to_pylist()
        ]
        joined = b"\n".join([*normalized, b""])
        data = np.frombuffer(joined, np.uint8)
        is_break = data == ord("\n")
        word_edges = np.flatnonzero(
            np.diff(is_break | (data == ord(" ")), prepend=True)
        )
        word_starts = word_edges[::2].copy()
        breaks = np.flatnonzero(is_break)
        offsets = np.concatenate(([0], np.cumsum(word_edges[1::2] - word_starts)))
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(joined.translate(None, b" \n")),
        ]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_starts), buffers
        ).dictionary_encode()
        symbols = np.insert(
            words.indices.to_numpy(), np.searchsorted(word_starts, breaks), END_SYMBOL
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in normalized)])
        bounds = np.searchsorted(word_starts, text_starts) + np.searchsorted(
            breaks, text_starts
        )
        return TokenizedTexts(words.dictionary, symbols, bounds)


def shard_slices(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[slice]:
    """Slice texts into consecutive shards of at most ``shard_bytes``, excluding each last text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    shard_ids = (np.cumsum(sizes) - sizes) // shard_bytes
    starts = np.flatnonzero(np.diff(shard_ids, prepend=-1)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))


def lookup_word_ids(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or ``END_SYMBOL`` if it is missing."""
    return (
        pc.index_in(words.cast(vocabulary.type), vocabulary)
        .fill_null(END_SYMBOL)
        .to_numpy()
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each binary word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(False)), np.uint64, len(words)
    )


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    sizes = stops - starts
    return np.arange(sizes.sum()) + np.repeat(stops - np.cumsum(sizes), sizes)
