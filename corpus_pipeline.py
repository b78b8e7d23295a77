"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory. All but the last stage preserve the columns of ``docs``. See each
stage's operator for how it handles nulls, empty and very long texts, duplicate rows, extra columns
and empty tables. Long texts are never truncated, and deduplication keeps the smallest ``doc_id``.

Line deduplication runs before near-duplicate detection. As a result, a near duplicate that shares
whole lines with an earlier document loses those lines and is retained with only its unique lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from flightlens.llm import mixing
from flightlens.llm.line_dedup import dedup_lines
from flightlens.llm.packing import pack
from flightlens.llm.partitioning import unique_column_name
from flightlens.llm.quality_classifier import train_quality_classifier
from flightlens.llm.queries import is_held_out, read_table
from flightlens.llm.simhash import drop_near_duplicates
from flightlens.llm.text import WORD_PATTERN, word_count
from flightlens.sources.scratch import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return train_quality_classifier(docs, labels).accepted(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines, update ``n_chars`` and drop documents this leaves with no words."""
    report_col = unique_column_name(docs, "removed")
    has_removals = col(report_col)["n_lines"] > 0
    deduped = dedup_lines(docs, report=report_col).filter(
        ~has_removals | col("text").rlike(WORD_PATTERN)
    )
    if "n_chars" in docs.columns:
        n_chars = when(has_removals, length("text")).otherwise(col("n_chars"))
        deduped = deduped.withColumn("n_chars", n_chars)
    return deduped.drop(report_col)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to round-robin weights of 5, 2 and 1. Upsampled copies share an ID."""
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(docs, word_count("text"))
    )
    return mixing.mix(docs, mixing.compute_sampling_rates(sources))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the words of all documents, including upsampled copies, into training sequences."""
    return pack(docs, word_count("text"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
