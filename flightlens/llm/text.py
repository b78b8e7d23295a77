"""Shared column expressions for document text and keys."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Replace each ASCII whitespace character with a space."""
    return regexp_replace(null_to_empty(text), r"[\x09-\x0D]", " ")


def words(text: Column | str) -> Column:
    """Split a text into words; null gives an empty array. Faster than matching each word."""
    return F.filter(split(normalize_whitespace(text), " "), lambda word: word != "")


def word_count(text: Column | str) -> Column:
    return size(words(text)).cast("long")


def split_lines(text: Column | str) -> Column:
    """Split a text on line feeds, keeping empty lines."""
    return split(null_to_empty(text), "\n")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if lambdas in ``body`` reuse it."""
    return transform(array(value), lambda bound: body(bound))[0]


def document_key() -> Column:
    """Build a non-null key that sorts documents by ``doc_id``, nulls last.

    A hash of ``text`` is the deterministic tiebreaker for rows that share an id.
    """
    return struct(
        col("doc_id").isNull().alias("anonymous"),
        coalesce(col("doc_id").cast("long"), lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    )


def document_id(key: Column) -> Column:
    """Extract the original ``doc_id`` from a document key."""
    return when(~key["anonymous"], key["id"])
