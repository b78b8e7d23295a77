"""Collocation mining: find frequent phrases whose words co-occur more often than expected by chance.

ASCII letters are lowercased. Text is split into fragments at ``.,;:!?`` and line breaks, then
tokenized on spaces and tabs. Phrases never span fragments, and each ``lang`` is counted separately.
Counting is implemented in ``phrase_counts``.

A null ``lang`` is treated as ``und``. Null and empty texts have no words, long texts are not
truncated, and invalid UTF-8 bytes become U+FFFD. Duplicate rows are each counted. IDs and other
columns are ignored. A language with no frequent phrases produces no rows, and neither does an empty
table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from flightlens.llm.partitioning import join_lookup
from flightlens.llm.phrase_counts import CountingLimits, count_phrases
from flightlens.operators.keyed import top_n_per_key

# Scores are expressed in thousandths.
SCORE_SCALE = 1000


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorb_percent: int = 100,
    limits: CountingLimits = CountingLimits(),
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``score`` for phrases of two to ``max_words`` words.

    A phrase occurs ``a`` times (at least ``min_count``) among the ``n`` words of its language. Each
    split into two parts, with counts ``l`` and ``r``, scores ``floor(1000 * a * n / (l * r))`` in
    exact arithmetic. The lowest-scoring split is used, with ties going to the first. A phrase is
    dropped if it is contained in a longer one that has at least ``absorb_percent`` of its count.
    """
    counts = count_phrases(docs, min_count, max_words, limits)
    phrases = counts.withColumn("words", F.split("phrase", " ")).filter(
        size("words") > 1
    )
    return _score_phrases(_drop_subsumed_phrases(phrases, absorb_percent), counts)


def top_collocations(collocations: DataFrame, count: int) -> DataFrame:
    """Return the top phrases per language with their ``rank``, by score, count, then UTF-8 byte order."""
    ranked = top_n_per_key(
        collocations, ["lang"], "score DESC, a DESC, phrase", count, "rank"
    )
    return ranked.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


def _subphrase(first: Column | int, count: Column) -> Column:
    return array_join(F.slice("words", first, count), " ")


def _drop_subsumed_phrases(phrases: DataFrame, absorb_percent: int) -> DataFrame:
    """Drop phrases contained in a longer phrase with at least ``absorb_percent`` of their count.

    Checking one-word extensions is sufficient, since extending a phrase never increases its count.
    """
    subphrases = array(*(_subphrase(first, size("words") - 1) for first in (1, 2)))
    extension_counts = (
        phrases.filter(size("words") > 2)
        .select("lang", explode(subphrases).alias("phrase"), "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    not_subsumed = col("longer").isNull() | (
        100 * col("longer") < absorb_percent * col("count")
    )
    return phrases.join(extension_counts, ["lang", "phrase"], "left").filter(
        not_subsumed
    )


def _score_phrases(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Score each phrase by its lowest-scoring split.

    A single lookup join fetches the counts for both parts of every split and for the empty phrase,
    which holds the language's total word count.
    """
    split_points = sequence(lit(1), size("words") - 1)
    prefixes = transform(split_points, lambda split: _subphrase(1, split))
    suffixes = transform(
        split_points, lambda split: _subphrase(split + 1, size("words"))
    )
    parts = phrases.select(
        "lang",
        "phrase",
        col("count").alias("a"),
        posexplode(concat(array(lit("")), prefixes, suffixes)).alias("place", "part"),
    )
    count_lookup = counts.select(array("lang", "phrase").alias("key"), "count")
    row_bytes = 96 + octet_length(array_join("key", ""))
    part_counts = (
        join_lookup(
            parts, array("lang", "part"), count_lookup, col("phrase"), row_bytes
        )
        .groupBy("lang", "phrase", "a")
        .agg(
            sort_array(collect_list(struct("place", "count")))["count"].alias("counts")
        )
    )
    n = col("counts")[0]
    num_splits = shiftright(size("counts"), 1)

    def score_split(split: Column) -> Column:
        left, right = (col("counts")[index] for index in (split, num_splits + split))
        numerator = _to_decimal(col("a")) * n * SCORE_SCALE
        denominator = _to_decimal(left) * right
        score = call_function("div", numerator, denominator).alias("score")
        return struct(score, split.alias("cut"), left.alias("l"), right.alias("r"))

    scores = transform(sequence(lit(1), num_splits), score_split)
    scored = part_counts.withColumn("cut", array_min(scores))
    return scored.select(
        "lang", "phrase", "a", "cut.l", "cut.r", n.alias("n"), "cut.score"
    )


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(38, 0)")
