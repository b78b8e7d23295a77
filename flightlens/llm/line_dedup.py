"""Deduplicate repeated runs of lines using a suffix array over line hashes.

A run is a sequence of consecutive lines in one document. It is a duplicate if the same lines start
earlier in that document or in one with a smaller ``doc_id``. Duplicate runs of at least
``min_lines`` lines are removed, regardless of line length. The first occurrence of a line is always
kept. Only column expressions are used.

Lines are split on line feeds and compared exactly by a 128-bit hash. Lines with no words are
ignored: they do not break a run, and are removed only if they fall inside one. Null and empty texts
are unchanged. Null ids sort last. Rows with the same id but different texts are separate documents,
ordered deterministically; rows with the same id and text count as one document, and each receives
its result. Long texts are not truncated, and each doubling of the longest repeated run adds one
pass. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from flightlens.llm.partitioning import (
    null_safe_left_join,
    unique_column_name,
    with_group_aggregates,
)
from flightlens.llm.suffix_array import build_suffix_array, with_lcp
from flightlens.llm.text import (
    WORD_PATTERN,
    document_id,
    document_key,
    let,
    split_lines,
)
from flightlens.sources.scratch import materialize


def dedup_lines(
    docs: DataFrame, min_lines: int = 1, report: str = "removed"
) -> DataFrame:
    """Remove duplicate runs from ``text`` and add a column reporting what was removed.

    The ``report`` column replaces any existing column of that name. It is a struct of ``n_lines``,
    the number of lines removed, and ``runs``, the maximal duplicate runs. Each run has a zero-based
    ``first_line`` and ``last_line``, and the ``source_doc_id`` and ``source_line`` where its
    leading lines first occur.
    """
    runs_col = unique_column_name(docs, "runs")
    runs_by_document = (
        _find_duplicate_runs(_repeated_line_symbols(docs), min_lines)
        .groupBy("document")
        .agg(sort_array(collect_list("run")).alias(runs_col))
    )
    # The runs grow with the corpus, so never broadcast them. Materialize them so that the join has
    # two plain shuffles and adaptive query execution can split skewed partitions on either side.
    docs_with_runs = null_safe_left_join(
        docs, materialize(runs_by_document).hint("merge"), document=document_key()
    )
    removed_runs = coalesce(runs_col, array())
    retained_lines = let(
        split_lines("text"),
        lambda all_lines: _lines_outside_runs(all_lines, removed_runs),
    )
    n_lines = aggregate(
        removed_runs,
        lit(0),
        lambda acc, run: acc + run["last_line"] - run["first_line"] + 1,
    )
    return docs_with_runs.withColumns(
        {
            "text": when(
                size(removed_runs) > 0, array_join(retained_lines, "\n")
            ).otherwise(col("text")),
            report: struct(n_lines.alias("n_lines"), removed_runs.alias("runs")),
        }
    ).drop(runs_col)


def _repeated_line_symbols(docs: DataFrame) -> DataFrame:
    """Return the input symbols for the suffix array, each with its ``document`` and ``line``.

    A unique line cannot be part of a repeated run, so it only acts as a sequence separator. Unique
    lines come directly from an aggregation, which avoids a skewed join on frequent line hashes.
    """
    hashed_lines = transform(
        split_lines("text"),
        lambda line, line_number: when(
            line.rlike(WORD_PATTERN),
            struct(line_number.alias("line"), unhex(md5(line)).alias("symbol")),
        ),
    )
    sequences = materialize(
        docs.select(
            document_key().alias("document"),
            array_compact(hashed_lines).alias("entries"),
        ).dropDuplicates(["document"])
        # Surrogate join key for this materialized table; results do not depend on its value.
        .withColumn("number", monotonically_increasing_id())
    )
    separators = (
        sequences.select(
            "number", posexplode("entries.symbol").alias("index", "symbol")
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("n"),
            F.max("number").alias("number"),
            F.max("index").alias("at"),
        )
        .filter(col("n") == 1)
        .groupBy("number")
        .agg(sort_array(collect_list("at")).alias("breaks"))
    )
    separator_indices = coalesce("breaks", array())
    segments = zip_with(
        array_prepend(separator_indices, -1),
        array_append(separator_indices, size("entries")),
        lambda left, right: F.slice("entries", left + 2, right - left - 1),
    )
    return materialize(
        sequences.join(separators, "number", "left")
        .select("document", explode(segments).alias("stretch"))
        .select("document", size("stretch").alias("length"), posexplode("stretch"))
        .select(
            "document",
            "col.*",
            "length",
            (col("length") - col("pos")).alias("remaining"),
            monotonically_increasing_id().alias("position"),
        )
    )


def _find_duplicate_runs(symbols: DataFrame, min_lines: int) -> DataFrame:
    """Return ``document`` and ``run`` for every maximal duplicate run.

    The suffixes in a longest common prefix (LCP) interval are the occurrences of one run, whose
    length is the minimum LCP within the interval. All but the earliest are duplicates. Only the
    outermost intervals of depth at least ``min_lines`` are needed, because their duplicates cover
    those of nested intervals.
    """
    suffix_array = build_suffix_array(symbols, depths=(min_lines,))
    suffixes = with_lcp(suffix_array, symbols).join(
        symbols.select("position", "document", "line"), "position"
    )
    interval = col(f"interval_{min_lines}")
    occurrences = materialize(
        suffixes.filter(col("remaining") >= min_lines).select(
            interval.alias("interval"),
            "position",
            struct("document", "line").alias("place"),
            when(col("rank") > interval, col("lcp")).alias("lcp"),
        )
    )
    duplicates = with_group_aggregates(
        occurrences,
        col("interval"),
        col("position"),
        size=(F.min, "lcp"),
        source=(F.min, "place"),
    ).filter(col("place") != col("source"))
    end_lines = symbols.select(
        col("position").alias("end"), col("line").alias("last_line")
    )
    return _merge_overlapping_runs(
        duplicates.join(end_lines, col("position") + col("size") - 1 == col("end"))
    )


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping duplicates into a single run, keeping the source of the first."""
    window = Window.partitionBy("document").orderBy("line", desc("last_line"), "source")
    prev_max_end = F.max("last_line").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    first_duplicate = F.min(struct("line", -col("last_line"), "source"))
    run = struct(
        first_duplicate["line"].alias("first_line"),
        F.max("last_line").alias("last_line"),
        document_id(first_duplicate["source"]["document"]).alias("source_doc_id"),
        first_duplicate["source"]["line"].alias("source_line"),
    )
    return (
        duplicates.select("place.*", "last_line", "source")
        .withColumn("opens", coalesce(col("line") > prev_max_end, lit(True)))
        .withColumn("number", count_if("opens").over(window))
        .groupBy("document", "number")
        .agg(run.alias("run"))
    )


def _lines_outside_runs(all_lines: Column, runs: Column) -> Column:
    """Return the lines not covered by ``runs``, which must be sorted and non-overlapping."""

    def get_gap_lines(index: Column) -> Column:
        start = coalesce(get(runs, index - 1)["last_line"] + 1, lit(0))
        stop = coalesce(get(runs, index)["first_line"], size(all_lines))
        # Avoid F.slice: inside a lambda, each slice would first copy the whole array.
        return transform(
            array_repeat(start, stop - start), lambda offset, i: all_lines[offset + i]
        )

    return flatten(transform(sequence(lit(0), size(runs)), get_gap_lines))
