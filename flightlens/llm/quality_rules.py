"""Heuristic quality rules, run as a cascade that short-circuits on the first rejection.

Each rule's cost and selectivity are estimated on a sample, and the rules are ordered by rejections
per unit cost. The sample affects only that order: every row is evaluated on its full text, and
whether it is kept does not depend on the order. Only column expressions are used.

Null text is treated as empty: all its metrics are 0, and it fails the minimum word count. A rule
that evaluates to null does not reject. Rows are evaluated independently, so ids and duplicates do
not matter. Added columns replace those of the same name. Tied rules keep their input order; with an
empty table or sample, all rules tie.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    concat,
    concat_ws,
    flatten,
    get,
    isnull,
    length,
    lit,
    regexp_count,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flightlens.llm.text import (
    WORD_PATTERN,
    let,
    split_lines,
    null_to_empty,
    normalize_whitespace,
    word_count,
    words,
)
from flightlens.sources.scratch import cached

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
NGRAM_WORDS = 3
# Differences between two timed jobs below this many seconds are noise.
_TIMER_RESOLUTION = 0.002


@dataclass(frozen=True, eq=False)
class Rule:
    name: str
    rejects: Column


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: runtime in seconds per rule, and row count per set of rejecting rules."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]


def compute_text_metrics(text: Column | str = "text") -> dict[str, Column]:
    """Return the text metrics used by the rules, as long columns.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``#*$%&|<>``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words covered by a trigram that occurs more than once.
    """
    text = null_to_empty(text)
    counts = (
        word_count(text),
        length(replace(normalize_whitespace(text), lit(" "))),
        regexp_count(text, lit(r"[#*$%&|<>]")),
        let(
            _non_blank_lines(text),
            lambda lines: size(lines) - size(array_distinct(lines)),
        ),
        let(words(text), _count_repeated_ngram_words),
    )
    return {name: count.cast("long") for name, count in zip(METRIC_COLUMNS, counts)}


def base_rules(counts: Mapping[str, Column]) -> list[Rule]:
    """Return rules that reject texts under 50 words or with over half in repeated trigrams."""
    return [
        Rule("too_short", counts["n_words"] < 50),
        Rule("repetitive", 100 * counts["n_repeat_words"] > 50 * counts["n_words"]),
    ]


def standard_rules(
    text: Column | str = "text", counts: Mapping[str, Column] | None = None
) -> list[Rule]:
    """Return the base rules plus additional rules for prose in space-delimited languages.

    Pass ``counts`` if the metrics already exist as columns; otherwise each rule computes the
    metrics it needs, and only for the rows that reach it.
    """
    counts, text = counts or compute_text_metrics(text), null_to_empty(text)
    n_words = counts["n_words"]
    word_chars = counts["word_chars"]
    n_lines = size(_non_blank_lines(text))
    padded = concat(lit(" "), normalize_whitespace(text), lit(" "))

    def count_matches(pattern: str, column: Column = text) -> Column:
        return regexp_count(column, lit(pattern))

    return [
        *base_rules(counts),
        Rule("odd_word_length", ~word_chars.between(2 * n_words, 12 * n_words)),
        Rule("symbols", counts["n_symbols"] > 0.1 * n_words),
        Rule("repeated_lines", counts["n_dup_lines"] > 0.5 * n_lines),
        Rule(
            "few_letters", count_matches(r" [^ \p{L}]++(?= )", padded) > 0.2 * n_words
        ),
        Rule("shouting", count_matches(r"\p{Lu}{2,}") > 0.3 * n_words),
        Rule("bullet_list", count_matches(r"(?md)^[ \t]*[-*•‣▪] ") > 0.9 * n_lines),
        Rule("teasers", count_matches(r"(?md)(?:\.\.\.|…)[ \t\r]*$") > 0.3 * n_lines),
    ]


def profile_rules(sample: DataFrame, rules: Sequence[Rule]) -> RuleProfile:
    """Run and time every rule on every row of a sample."""
    with cached(sample):
        failed_rules = array_compact(
            array(*(when(rule.rejects, rule.name) for rule in rules))
        )
        rejection_counts = (
            sample.select(failed_rules.alias("failed"))
            .groupBy("failed")
            .count()
            .collect()
        )
        baseline = _time_condition(sample, lit(False))
        seconds = {
            rule.name: max(
                _time_condition(sample, rule.rejects) - baseline, _TIMER_RESOLUTION
            )
            for rule in rules
        }
    return RuleProfile(
        seconds, {frozenset(names): n_rows for names, n_rows in rejection_counts}
    )


def order_rules(rules: Sequence[Rule], profile: RuleProfile) -> list[Rule]:
    """Order rules greedily by how many of the remaining rows they reject per second."""
    pending, ordered, remaining = list(rules), [], dict(profile.rejections)

    def rejections_per_second(rule: Rule) -> float:
        n_rejected = sum(
            n_rows for names, n_rows in remaining.items() if rule.name in names
        )
        return n_rejected / profile.seconds[rule.name]

    while pending:
        ordered.append(max(pending, key=rejections_per_second))
        pending.remove(ordered[-1])
        remaining = {
            names: n_rows
            for names, n_rows in remaining.items()
            if ordered[-1].name not in names
        }
    return ordered


def apply_cascade(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule that rejects. Later rules are not run."""
    rejected_by = when(lit(False), lit(None).cast("string"))
    for rule in rules:
        rejected_by = rejected_by.when(rule.rejects, rule.name)
    return docs.withColumn("rejected_by", rejected_by).withColumn(
        "kept", isnull("rejected_by")
    )


def evaluate_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    columns: dict[str, Column] | None = None,
    sample_rows: int = 1000,
) -> DataFrame:
    """Apply the rules in an order optimized on a uniform sample of about ``sample_rows`` rows.

    ``columns`` are added first so the rules can reference them. The order depends on timings, so
    ``rejected_by`` may vary between runs for a row that fails several rules.
    """
    sample = docs.sample(fraction=min(1.0, sample_rows / max(docs.count(), 1)), seed=0)
    # Add the columns after sampling; otherwise Spark would compute them for all rows.
    profile = profile_rules(sample.withColumns(columns or {}), rules)
    return apply_cascade(docs.withColumns(columns or {}), order_rules(rules, profile))


def _time_condition(sample: DataFrame, condition: Column) -> float:
    """Return the faster of two runs in seconds, since the first also compiles the expression."""
    durations = []
    for _ in range(2):
        writer = sample.select(condition).write.format("noop").mode("append")
        start = time.perf_counter()
        writer.save()
        durations.append(time.perf_counter() - start)
    return min(durations)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN))


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by repeated n-grams, in O(n log n).

    N-grams are first sorted as longs, with a hash in the high bits and the start index in the low
    bits. Only those adjacent to an equal hash are then compared as text.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [
            get(tokens, start + offset if offset else start)
            for offset in range(NGRAM_WORDS)
        ]

    def encode_key(start: Column) -> Column:
        return shiftleft(xxhash64(*ngram_at(start)), 32) + start

    def decode_key(key: Column) -> Column:
        start = key.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    keys = transform(sequence(lit(0), size(tokens) - NGRAM_WORDS), encode_key)
    candidates = _adjacent_duplicates(
        keys, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0
    )
    repeated = _adjacent_duplicates(
        transform(array_distinct(candidates), decode_key),
        lambda a, b: a["words"] == b["words"],
    )
    spans = transform(
        repeated["start"], lambda pos: sequence(pos, pos + NGRAM_WORDS - 1)
    )
    n_covered = size(array_distinct(flatten(spans)))
    return when(size(tokens) < NGRAM_WORDS, 0).otherwise(n_covered)


def _adjacent_duplicates(
    values: Column, is_match: Callable[[Column, Column], Column]
) -> Column:
    """Sort ``values`` and return both elements of each adjacent pair satisfying ``is_match``."""

    def match_adjacent(sorted_values: Column) -> Column:
        next_values = F.slice(sorted_values, 2, size(sorted_values))
        return zip_with(
            sorted_values, next_values, lambda a, b: when(is_match(a, b), array(a, b))
        )

    return flatten(array_compact(let(sort_array(values), match_adjacent)))
