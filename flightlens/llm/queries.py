"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding), ``pages`` (page_id, url, html) and ``benchmark`` (item_id,
text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha1,
    sha2,
    size,
    struct,
    when,
)

from flightlens.llm import mixing, quality_rules
from flightlens.llm.collocations import mine_collocations, top_collocations
from flightlens.llm.decontamination import with_overlap
from flightlens.llm.html_templates import extract_main_text
from flightlens.llm.licenses import scan_licenses
from flightlens.llm.line_dedup import dedup_lines
from flightlens.llm.nearest import nearest_neighbours
from flightlens.llm.packing import pack
from flightlens.llm.partitioning import with_group_aggregates
from flightlens.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    train_quality_classifier,
)
from flightlens.llm.simhash import near_duplicate_groups
from flightlens.llm.text import document_id, word_count
from flightlens.llm.warc_reader import read_packages
from flightlens.llm.warc_writer import write_packages
from flightlens.sources.folders import escape_glob
from flightlens.sources.scratch import materialize, create_scratch_folder


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{escape_glob(str(data_dir))}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a mix with round-robin source weights 5, 2 and 1.

    The mix targets 150% of the total word count, with each source capped at two epochs.
    """
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(doc_sizes, col("size"))
    )
    return mixing.with_mix_plan(
        doc_sizes, mixing.compute_sampling_rates(sources)
    ).select(
        "doc_id",
        "size",
        "mix.source_size",
        "mix.target",
        (col("size") * col("mix.copies")).alias("taken"),
        "source",
        "mix.rate",
        "mix.copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of high quality, trained without the holdout labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    scores = train_quality_classifier(docs, labels).scores(docs)
    scored = scores.withColumn("doc_id", document_id(col("document")))
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences detected in each document, as full text or as a notice."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it fails a base rule, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    counts = {name: col(name) for name in quality_rules.METRIC_COLUMNS}
    too_short, repetitive = (rule.rejects for rule in quality_rules.base_rules(counts))
    rules = quality_rules.standard_rules(counts=counts)
    evaluated = quality_rules.evaluate_rules(
        docs, rules, columns=quality_rules.compute_text_metrics()
    )
    return evaluated.select(
        "doc_id", *counts, (too_short | repetitive).alias("base_failed"), "kept"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's placement in sequences of 512, 1,024, 2,048 or 4,096 words."""
    return pack(read_table(spark, data_dir, "documents"), word_count("text"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages, read them back and return one summary row per page.

    Payload size and digest are computed from the bytes read. A revisit record inherits them from
    the response record it refers to.
    """
    packages = write_packages(
        read_table(spark, data_dir, "pages"), create_scratch_folder(spark)
    )
    content = struct(
        "page_id",
        octet_length("payload").cast("long").alias("bytes"),
        sha1("payload").alias("digest"),
    )
    is_response = col("record_type") == "response"
    records = materialize(
        read_packages(packages).select(
            "page_id",
            "record_type",
            "offset",
            coalesce("refers_to", "record_id").alias("response_id"),
            when(is_response, content).alias("content"),
        )
    )
    resolved = with_group_aggregates(
        records, col("response_id"), col("offset"), response=(F.max, "content")
    )
    return resolved.select(
        "page_id",
        col("response.bytes").alias("payload_bytes"),
        col("response.digest").alias("payload_digest"),
        "record_type",
        when(~is_response, col("response.page_id")).alias("refers_to"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word-shingle SimHash and its component at Hamming distance <= 3."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with later duplicates of line runs removed, plus the removed runs."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "text",
        col("removed.n_lines").cast("long").alias("n_removed_lines"),
        col("removed.runs").alias("removed_runs"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_tokens")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words covered by benchmark 10-grams, and the matching items.

    ``items_sha256`` is the digest of the matching item ids, sorted as strings and joined by commas.
    """
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    overlaps = with_overlap(docs, benchmark).select("doc_id", "overlap.*")
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["first"],
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def top_collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words that occur at least 100 times."""
    return top_collocations(
        mine_collocations(read_table(spark, data_dir, "documents")), 2000
    )
