"""Generalized suffix array and longest common prefix (LCP) array built with DataFrame operations.

The input has one row per symbol: ``position`` (unique, non-negative, consecutive within a
sequence), ``symbol`` (a hash of at least two bytes), ``remaining`` (symbols from here to the end of
the sequence, inclusive) and ``length`` (of the sequence). Every sequence ends in a unique
terminator, so common prefixes never cross sequence boundaries.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    conv,
    count,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    substring,
    when,
)

from flightlens.llm.partitioning import salt_bucket_count
from flightlens.sources.scratch import materialize

# Adding this to a position gives a unique terminator that sorts before every rank.
_TERMINATOR_BASE = -(1 << 62)


def build_suffix_array(symbols: DataFrame, depths: tuple[int, ...] = ()) -> DataFrame:
    """Sort all suffixes by prefix doubling. Returns ``position`` and ``remaining`` with:

    - ``rank``: the suffix's zero-based index in the array;
    - ``agreed``: a lower bound on the LCP with its predecessor, which is at most twice this value;
    - ``interval_D`` for each depth D: the index of the first suffix that shares its first D
      symbols, i.e. the left bound of its LCP interval at that depth.

    Each pass splits suffixes that share their first ``width`` symbols by the rank of what follows.
    Sequences shorter than ``width`` already have their final ranks and skip the remaining passes.
    """
    num_symbols, max_length = symbols.agg(count("*"), F.max("length")).first()
    num_buckets = salt_bucket_count(symbols)
    leading_bytes = conv(F.hex(substring("key", 1, 2)), 16, 10).cast("long")
    unsorted = symbols.select(
        "position",
        "remaining",
        "length",
        lit(0).alias("rank"),
        col("symbol").alias("key"),
    )
    suffixes = _refine_ranks(
        unsorted, shiftright(leading_bytes * num_buckets, 16), num_buckets
    )
    suffixes = suffixes.drop("moved").withColumn("agreed", lit(0))
    width, finalized_dfs = 1, []
    while True:
        intervals = {
            f"interval_{depth}": col("rank") for depth in depths if depth >= width
        }
        suffixes = materialize(suffixes.withColumns(intervals))
        finalized_dfs.append(suffixes.filter(col("length") < width))
        if width > (max_length or 0):
            return reduce(DataFrame.unionByName, finalized_dfs).drop("length")
        step = min([width, *(depth - width for depth in depths if depth > width)])
        next_rank = coalesce(
            lead("rank", step).over(_sequence_window()),
            col("position") + _TERMINATOR_BASE,
        )
        keyed = suffixes.filter(col("length") >= width).withColumn("key", next_rank)
        refined = _refine_ranks(
            keyed, expr(f"key div {num_symbols // num_buckets + 1}"), num_buckets
        )
        lcp_lower_bound = when(col("moved"), width).otherwise(col("agreed"))
        suffixes = refined.withColumn("agreed", lcp_lower_bound).drop("moved")
        width += step


def with_lcp(suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add ``lcp``: the number of symbols that a suffix shares with its predecessor in the array.

    If a suffix and its predecessor each start one symbol after an adjacent pair, their LCP is that
    pair's minus one. Only the remaining, irreducible pairs are compared symbol by symbol. Their
    LCPs sum to O(n log n), so even a sequence of one repeated symbol avoids quadratic work.
    """
    predecessors = suffixes.select(
        (col("rank") + 1).alias("rank"),
        col("position").alias("other"),
        col("remaining").alias("other_remaining"),
    )
    window = _sequence_window()
    is_reducible = (lag("other").over(window) + 1 == col("other")) & (
        lag("agreed").over(window) > 1
    )
    lcp_upper_bound = least(
        greatest(2 * col("agreed") - 1, lit(0)), "remaining", "other_remaining"
    )
    pairs = materialize(
        suffixes.join(predecessors, "rank", "left")
        .withColumn("at_most", when(~is_reducible.eqNullSafe(True), lcp_upper_bound))
        .drop("other_remaining")
    )

    probes = pairs.filter(col("at_most") > col("agreed")).select(
        "position",
        "other",
        explode(sequence("agreed", col("at_most") - 1)).alias("offset"),
    )
    for side in ("position", "other"):
        symbol_lookup = symbols.select(
            col("position").alias("at"), col("symbol").alias(f"{side}_has")
        )
        probes = probes.join(
            symbol_lookup, col(side) + col("offset") == col("at")
        ).drop("at")
    mismatches = (
        probes.filter(col("position_has") != col("other_has"))
        .groupBy("position")
        .agg(F.min("offset").alias("mismatch"))
    )
    prefix_end = col("position") + coalesce("mismatch", "at_most")
    lcp = last(prefix_end, ignorenulls=True).over(window) - col("position")
    return (
        pairs.join(mismatches, "position", "left")
        .withColumn("lcp", lcp.cast("int"))
        .drop("other", "at_most", "mismatch", "agreed")
    )


def _sequence_window() -> Window:
    return Window.partitionBy(col("position") + col("remaining")).orderBy("position")


def _refine_ranks(
    suffixes: DataFrame, key_range: Column, num_buckets: int
) -> DataFrame:
    """Increase each ``rank`` by the number of suffixes with the same rank and a smaller ``key``.

    To avoid skew, equal (rank, key) pairs are counted and joined back in salted buckets, and the
    counts within a rank are summed per key range. Neither a frequent prefix nor a frequent
    continuation ends up in a single task.
    """
    salted = suffixes.withColumn("salt", pmod(F.hash("position"), lit(num_buckets)))
    counts = (
        salted.groupBy("rank", "key", "salt").count().withColumn("key_range", key_range)
    )
    range_window = Window.partitionBy("rank", "key_range").orderBy("key")
    same_key_window = range_window.rangeBetween(Window.currentRow, Window.currentRow)
    counts = counts.withColumn(
        "smaller",
        F.sum("count").over(range_window) - F.sum("count").over(same_key_window),
    )
    range_sizes = salted.groupBy("rank", key_range.alias("key_range")).count()
    preceding_count = F.sum("count").over(
        Window.partitionBy("rank").orderBy("key_range")
    ) - col("count")
    range_starts = range_sizes.select(
        "rank", "key_range", preceding_count.alias("start")
    ).filter(col("start") > 0)
    shift = col("smaller") + coalesce("start", lit(0))
    shifts = counts.join(range_starts, ["rank", "key_range"], "left").select(
        "rank", "key", "salt", shift.alias("shift")
    )
    return (
        salted.join(shifts.filter(col("shift") > 0), ["rank", "key", "salt"], "left")
        .withColumn("moved", col("shift").isNotNull())
        .withColumn("rank", col("rank") + coalesce("shift", lit(0)))
        .drop("key", "salt", "shift")
    )
