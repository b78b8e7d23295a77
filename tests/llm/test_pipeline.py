"""Test the corpus pipeline stages end to end. The low-quality texts are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from flightlens.sources.scratch import materialize
from tests.building import values
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    make_df_with_extra_columns,
)

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def test_each_stage_applies_its_transformation(spark, tmp_path):
    rng = random.Random(0)
    texts = {n: generate_text(rng, rng.randint(60, 3000)) for n in range(150)}
    low_quality_ids = set(range(0, 150, 3))
    texts |= {n: texts[n].replace(" ", "### ") for n in low_quality_ids}
    texts[1] = generate_text(rng, 3000)
    exact_dup_id = 200
    partial_dup_id = 201
    near_dup_id = 202
    unique_line = generate_text(rng, 300)
    texts |= {
        exact_dup_id: texts[2],
        partial_dup_id: f"{unique_line}\n{texts[4]}",
        near_dup_id: f"{texts[1]} ba",
    }
    rows = [(n, text, ("a", "b", "c", None)[n % 4]) for n, text in texts.items()]
    docs = make_documents(spark, [*rows, rows[5], (None, generate_text(rng, 300), "a")])
    docs = docs.withColumn("n_chars", length("text").cast("long"))
    labels = make_df_with_extra_columns(
        spark, LABEL_SCHEMA, ((n, int(n not in low_quality_ids)) for n in range(130))
    )
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, filtered, line_deduped, near_deduped, mixed, packed = results
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    assert_extra_columns_preserved(mixed)

    def count_ids(df) -> Counter:
        return Counter(values(df, "doc_id"))

    assert set(count_ids(docs) - count_ids(filtered)) == low_quality_ids
    assert set(count_ids(filtered) - count_ids(line_deduped)) == {exact_dup_id}
    partial_dup = line_deduped.filter(col("doc_id") == partial_dup_id)
    assert values(partial_dup, "text", "n_chars") == [(unique_line, len(unique_line))]
    assert set(count_ids(line_deduped) - count_ids(near_deduped)) == {near_dup_id, 5}
    assert set(count_ids(mixed).values()) == {1, 2} and set(count_ids(mixed)) < set(
        count_ids(near_deduped)
    )
    assert count_ids(packed.filter("doc_offset = 0")) == count_ids(mixed)
    assert sum(values(packed, "n_tokens")) == sum(
        len(t.split()) for t in values(mixed, "text")
    )


@pytest.mark.parametrize(
    "rows", [[(1, None), (2, ""), (None, " "), (3, "la li " * 200_000)], []]
)
def test_edge_case_and_empty_corpora_are_packed_without_token_loss(
    spark, tmp_path, rows
):
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    make_df_with_extra_columns(spark, LABEL_SCHEMA, []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    packed = corpus_pipeline.run(spark, str(tmp_path)).filter("sequence_id IS NOT NULL")
    assert set(values(packed, "doc_id")) == ({3} if rows else set())
    assert sum(values(packed.filter("copy = 0"), "n_tokens")) == (
        400_000 if rows else 0
    )


def test_blank_corpus_produces_no_sequences(spark, tmp_path):
    blank_docs = make_documents(spark, [(1, None), (2, ""), (None, " ")])
    blank_docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df_with_extra_columns(spark, LABEL_SCHEMA, []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert values(corpus_pipeline.run(spark, str(tmp_path)), "sequence_id") == []
