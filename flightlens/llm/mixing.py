"""Mix sources to target weights by upsampling or downsampling their documents.

Token counts are summed per source and converted to a sampling rate. Each document is then emitted
``floor(rate)`` times, plus once more with probability equal to the fractional part of the rate.
Only column expressions are used, and the sources table is never collected to the driver.

A null source is treated as a separate source. A null size counts as 0. A source with no tokens or
no positive weight has rate 0. Rows that share a ``doc_id`` (including null) all count towards their
source and share one random draw. Long texts are counted and repeated in full, so a source with a
few long texts can miss its target by up to their length. Empty input produces an empty result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    octet_length,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from flightlens.llm.partitioning import join_lookup, unique_column_name, with_position
from flightlens.sources.scratch import materialize


def compute_source_sizes(docs: DataFrame, size: Column) -> DataFrame:
    """Return each ``source`` with its total document size as ``source_size``."""
    total = F.sum(coalesce(size, lit(0))).cast("long")
    return materialize(docs.groupBy("source").agg(total.alias("source_size")))


def with_round_robin_weights(
    sources: DataFrame, weights: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Add ``weight`` by cycling through ``weights``, with sources in code point order, nulls last."""
    indexed_sources = with_position(
        sources, [col("source").asc_nulls_last()], lit(True)
    )
    weight_index = (col("position") % len(weights)).cast("int")
    return indexed_sources.withColumn(
        "weight", lit([float(w) for w in weights])[weight_index]
    ).drop("position")


def compute_sampling_rates(
    sources: DataFrame, total_share: float = 1.5, max_rate: float = 2.0
) -> DataFrame:
    """Compute ``source``, ``source_size``, ``target`` and ``rate`` from sources with a ``weight``.

    A budget of ``total_share`` times the total token count is allocated by weight. Each source is
    capped at ``max_rate`` times its own size, and the excess is redistributed until no source
    exceeds its cap. If the caps sum to less than the budget, every source is at its cap.
    """
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sources = materialize(
        sources.select("source", "source_size", weight.alias("weight"))
    )
    size = col("source_size")
    weight = col("weight")
    # Water-filling: tokens per unit of weight only increases, so a capped source stays capped.
    tokens_per_weight = 0.0
    while True:
        is_capped = weight * tokens_per_weight >= size * max_rate
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (total_share * total_size - max_rate * capped_size) / uncapped_weight
            if uncapped_weight
            else 0
        )
        if next_estimate <= tokens_per_weight:
            break
        tokens_per_weight = next_estimate
    target = least(weight * tokens_per_weight, size * float(max_rate))
    rate = coalesce(try_divide(target, size), lit(0.0))
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def with_mix_plan(
    docs: DataFrame, rates: DataFrame, seed: int = 0, output_col: str = "mix"
) -> DataFrame:
    """Add or replace a struct of ``source_size``, ``target``, ``rate`` and the row's ``copies``.

    Sampling hashes the seed and ``doc_id``, so it is deterministic across reruns and task retries.
    """
    rate_lookup = rates.select(
        col("source").alias("key"),
        struct("source_size", "target", "rate").alias(output_col),
    )
    row_bytes = coalesce(octet_length(col("key").cast("string")), lit(0)) + 64
    docs_with_rates = join_lookup(
        docs, col("source"), rate_lookup, col("doc_id"), row_bytes
    )
    rate = col(output_col)["rate"]
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    copies = floor(rate) + (uniform_draw < rate - floor(rate)).cast("long")
    return docs_with_rates.withColumn(
        output_col, col(output_col).withField("copies", copies.cast("int"))
    )


def mix(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Resample rows at their source's rate, leaving values unchanged. Drop sources with no rate."""
    plan_col = unique_column_name(docs, "mix")
    repeats = explode(array_repeat(lit(True), col(plan_col)["copies"]))
    return (
        with_mix_plan(docs, rates, seed, plan_col)
        .withColumn(plan_col, repeats)
        .drop(plan_col)
    )
