"""Detect licenses by matching digests of normalized text.

Text is normalized to ignore case, punctuation, whitespace, copyright statements, list markers and
spelling variants. Its digest is then joined to the digests of known licenses. Each paragraph and
line is looked up the same way. If one shares its prefix with a known multiline text, the span of
whole lines with that text's length is also looked up, which detects a license embedded in a longer
document regardless of line wrapping. Matching is exact, so changing a single word prevents a match.
Only column expressions are used.

Null or empty text gets the digest of the empty string and no license. Long texts are not truncated.
The result has one row per distinct pair of ``doc_id`` (including null) and text. Other columns are
ignored. Known texts that are null or empty after normalization never match, and those that share a
digest all match. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    format_string,
    left,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha1,
    size,
    sort_array,
    split,
    when,
)

from flightlens.llm.license_texts import NO_LICENSE, known_licenses
from flightlens.llm.partitioning import join_lookup
from flightlens.llm.text import document_id, document_key, null_to_empty
from flightlens.sources.scratch import materialize

# Maps each spelling variant to its canonical form. Both are written without spaces.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Matches a copyright statement up to the end of its sentence or line, or the start of the license
# terms. A sentence that merely contains the word "copyright" does not match.
_COPYRIGHT_PATTERN = (
    r"(?=[Cc©(])(?i:copyright[ \t:]*(?:\(c\)|[©\d<\[{])|©|\(c\)[ \t]*(?:\d{4}|copyright))[^\n]*?"
    r"(?:(?<!\b\p{Lu})\.(?=[ \t]+\p{Lu})"
    r"|(?=\n|\z|\b(?i:permission|redistribution|licen[sc]ed|released|distributed|spdx)\b))"
)
# Matches a list marker at the start of a line, after any comment characters.
_LIST_MARKER_PATTERN = r"\n[^\p{L}\p{N}\n(]*+(?:\d{1,2}\.|\(?(?:\d{1,2}|[a-z])\))[ \t]"
_PUNCTUATION_PATTERN = r"[^a-z\p{L}\p{N}&\n]+"
# A span of lines is a candidate if this many leading normalized characters match a known text.
_PREFIX_CHARS = 16


def normalize_lines(text: Column | str) -> Column:
    """Normalize text to lowercase letters, digits and ampersands, preserving inner newlines."""
    lowercased = concat(
        lit("\n"), lower(regexp_replace(null_to_empty(text), _COPYRIGHT_PATTERN, ""))
    )
    stripped = regexp_replace(
        regexp_replace(lowercased, _LIST_MARKER_PATTERN, "\n"), _PUNCTUATION_PATTERN, ""
    )
    return btrim(stripped, lit("\n"))


def license_digest(lines: Column) -> Column:
    """Return the SHA-1 of normalized lines after removing newlines and normalizing spelling."""
    return sha1(_normalize_spelling(lines))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Return ``doc_id``, the full-text ``digest``, ``licenses`` and ``matched`` for each document.

    ``known`` has the columns ``license`` and ``text``, and defaults to the built-in licenses.
    ``matched`` is ``text`` if the full text matches a license, in which case only that license is
    listed. It is ``notice`` if parts of the text match, and null if the sorted ``licenses`` array
    is empty. "All rights reserved" is omitted when a span of lines matches a license grant.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    known = materialize(known.select("license", normalize_lines("text").alias("lines")))
    digest_lookup = materialize(
        known.groupBy(license_digest(col("lines")).alias("key"))
        .agg(collect_set("license").alias("found"))
        .filter((col("key") != sha1(lit(""))) & (size("found") > 0))
    )
    prefix_lookup = materialize(
        known.filter(col("lines").contains("\n"))
        .groupBy(_text_prefix(_normalize_spelling(col("lines"))).alias("key"))
        .agg(collect_set(length(_normalize_spelling(col("lines")))).alias("lengths"))
    )

    def with_licenses(units: DataFrame) -> DataFrame:
        row_bytes = 96 + octet_length(array_join("found", " "))
        return join_lookup(
            units, col("digest"), digest_lookup, col("document"), row_bytes
        )

    prefix = col("opening")
    row_bytes = 128 + 4 * size("lengths")
    units = join_lookup(
        with_licenses(_hash_text_units(docs)),
        prefix,
        prefix_lookup,
        col("document"),
        row_bytes,
    )
    units = materialize(
        units.filter("entire OR found IS NOT NULL OR lengths IS NOT NULL")
    )
    spans = with_licenses(_hash_candidate_spans(docs, units)).withColumn(
        "granted", col("found").isNotNull()
    )

    def collect_licenses(matches: Column) -> Column:
        return sort_array(array_distinct(flatten(collect_set(matches))))

    all_licenses = collect_licenses(col("found"))
    is_full_match = size("as_text") > 0
    has_notice = size("parts") > 0
    return (
        units.unionByName(spans, allowMissingColumns=True)
        .groupBy("document")
        .agg(
            F.max(when(col("entire"), col("digest"))).alias("digest"),
            collect_licenses(when(col("entire"), col("found"))).alias("as_text"),
            when(F.max("granted"), array_remove(all_licenses, NO_LICENSE))
            .otherwise(all_licenses)
            .alias("parts"),
        )
        .select(
            document_id(col("document")).alias("doc_id"),
            "digest",
            when(is_full_match, col("as_text"))
            .otherwise(col("parts"))
            .alias("licenses"),
            when(is_full_match, "text").when(has_notice, "notice").alias("matched"),
        )
    )


def _normalize_spelling(lines: Column) -> Column:
    text = replace(lines, lit("\n"))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        text = replace(text, lit(variant), lit(canonical))
    return text


def _text_prefix(text: Column) -> Column:
    return left(text, lit(_PREFIX_CHARS))


def _hash_text_units(docs: DataFrame) -> DataFrame:
    """Return the ``digest`` and prefix (``opening``) of the full text, each paragraph and line."""
    canonical = col("canonical")
    # The full text comes first, so position 0 is the unit flagged as ``entire``.
    units = array_distinct(
        concat(array(canonical), split(canonical, "\n\n+"), split(canonical, "\n"))
    )
    return (
        docs.select(
            document_key().alias("document"), normalize_lines("text").alias("canonical")
        )
        .select("document", posexplode(units).alias("unit", "lines"))
        .withColumn("text", _normalize_spelling(col("lines")))
        .select(
            "document",
            (col("unit") == 0).alias("entire"),
            sha1("text").alias("digest"),
            _text_prefix(col("text")).alias("opening"),
        )
    )


def _hash_candidate_spans(docs: DataFrame, units: DataFrame) -> DataFrame:
    """Return the ``digest`` of each span of lines with the prefix and length of a known text."""
    # Normalized text contains no regex metacharacters, so it needs no escaping.
    prefix_pattern = array_join(split("opening", ""), r"\n*+")
    span_pattern = format_string(
        r"(?md)^(?=%s)(?=((?:\n*+[^\n]){%d}+)$)", prefix_pattern, "length"
    )
    patterns_by_document = materialize(
        units.withColumn("length", explode("lengths"))
        .groupBy(col("document").alias("key"))
        .agg(collect_set(span_pattern).alias("patterns"))
    )
    lines = normalize_lines("text")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        lines = regexp_replace(lines, r"\n*+".join(variant), canonical)
    texts = docs.select("doc_id", "text")
    row_bytes = 96 + 160 * size("patterns")
    return (
        join_lookup(
            texts, document_key(), patterns_by_document, col("doc_id"), row_bytes
        )
        .filter(col("patterns").isNotNull())
        .select(document_key().alias("document"), lines.alias("lines"), "patterns")
        .withColumn("pattern", explode("patterns"))
        .withColumn("run", explode(regexp_extract_all("lines", "pattern")))
        .select("document", sha1(replace("run", lit("\n"))).alias("digest"))
    )
