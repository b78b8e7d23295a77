"""Test quality rules against a pure-Python reference.

The low-quality texts are synthetic and deliberately corrupted.
"""

import random
import re
from collections import Counter

from pyspark.sql.functions import array_distinct, col, raise_error, sequence, size, when

from flightlens.llm import quality_rules, queries
from flightlens.llm.quality_rules import METRIC_COLUMNS, RuleProfile, Rule
from flightlens.llm.text import WORD_PATTERN
from tests.building import read_input, values
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
)


def reference_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " \n \n",
        "a b",
        "a a a",
        "a a a a",
        "a b 😀\x0b<c>\r\nx\nx\nx \n",
    ]
    texts += ["".join(rng.choices("ab# \n\t", k=200)) for _ in range(30)]
    # Long enough to cause hash collisions between distinct trigrams.
    texts += [" ".join(map(str, range(200_000))), "same " * 50_000]
    metrics_df = make_documents(spark, enumerate(texts)).withColumns(
        quality_rules.compute_text_metrics()
    )
    assert values(metrics_df, *METRIC_COLUMNS) == [
        reference_metrics(text) for text in texts
    ]


def test_each_rule_rejects_the_defect_it_targets(spark):
    rng = random.Random(1)
    words = generate_text(rng, 120).split()
    lines = [generate_text(rng, 12) for _ in range(12)]
    cases = [
        (None, " ".join(words[:50])),
        ("too_short", " ".join(words[:49])),
        ("too_short", None),
        ("repetitive", " ".join(words[:30] * 2)),
        ("odd_word_length", " ".join(word * 4 for word in words)),
        ("symbols", "# ".join(words)),
        ("repeated_lines", "\n".join([" ".join(words), *rng.choices(words[:5], k=20)])),
        ("few_letters", " ".join(f"{word} {n}" for n, word in enumerate(words))),
        ("shouting", " ".join(words).upper()),
        ("bullet_list", "\n".join(f"- {line}" for line in lines)),
        ("teasers", "...\n".join(lines)),
    ]
    docs = make_documents(spark, ((n, text) for n, (_, text) in enumerate(cases)))
    result = quality_rules.apply_cascade(docs, quality_rules.standard_rules())
    assert values(result, "rejected_by", "kept") == [
        (name, name is None) for name, _ in cases
    ]
    assert_extra_columns_preserved(result)


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("slow", "shadowed", "cheap", "rare")]
    profile = RuleProfile(
        seconds={"slow": 10, "shadowed": 2, "cheap": 1, "rare": 1},
        rejections={
            frozenset({"cheap", "shadowed", "slow"}): 40,
            frozenset({"slow"}): 30,
            frozenset({"rare"}): 5,
        },
    )
    ordered = quality_rules.order_rules(rules, profile)
    assert [rule.name for rule in ordered] == ["cheap", "rare", "slow", "shadowed"]


def test_profiling_measures_cost_and_selectivity(spark):
    costly = size(array_distinct(sequence(col("id"), col("id") + 100_000))) > 0
    rules = [Rule("costly", costly), Rule("cheap", col("id") % 2 == 0)]
    profile = quality_rules.profile_rules(spark.range(0, 200, 1, 2), rules)
    assert profile.rejections == {
        frozenset({"costly"}): 100,
        frozenset({"costly", "cheap"}): 100,
    }
    assert quality_rules.order_rules(rules, profile) == rules[::-1]


def test_cascade_short_circuits_after_first_rejection(spark):
    raise_if_evaluated = when(col("id") == 0, raise_error("reached").cast("boolean"))
    rules = [Rule("first", col("id") == 0), Rule("trap", raise_if_evaluated)]
    assert values(quality_rules.apply_cascade(spark.range(2), rules), "kept") == [
        False,
        True,
    ]


def test_handles_duplicate_rows_and_empty_input(spark):
    rules = quality_rules.base_rules(quality_rules.compute_text_metrics())
    docs = make_documents(spark, [(None, ""), (1, "a"), (1, "a")])
    assert values(quality_rules.evaluate_rules(docs, rules), "kept") == [False] * 3
    assert quality_rules.evaluate_rules(docs.limit(0), rules).isEmpty()


def test_query_keeps_only_high_quality_documents(spark, small_dir):
    results = (
        queries.quality_rule_results(spark, small_dir)
        .toArrow()
        .sort_by("doc_id")
        .to_pandas()
    )
    texts = read_input(small_dir, "documents").sort_by("doc_id")["text"].to_pylist()
    expected = [reference_metrics(text) for text in texts]
    assert list(results[list(METRIC_COLUMNS)].itertuples(index=False)) == expected
    assert list(results.base_failed) == [
        n < 50 or 2 * n_repeated > n for n, *_, n_repeated in expected
    ]
    labelled = results.merge(read_input(small_dir, "labels").to_pandas())
    assert (labelled.kept == (labelled.quality == 1) & ~labelled.base_failed).all()
