"""Test the quality classifier. The low-quality texts are synthetic and deliberately corrupted."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from flightlens.llm import queries
from flightlens.llm.network import fit_mlp, fit_temperature
from flightlens.llm.partitioning import BROADCAST_BYTES_KEY
from flightlens.llm.quality_classifier import train_quality_classifier
from flightlens.llm.word_vectors import (
    QUANTIZATION_SCALE,
    _hash_tokens,
    _hashes_to_index_vectors,
    fit_word_vectors,
)
from tests.building import read_input, settings, values
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_documents,
    generate_text,
    make_df_with_extra_columns,
)

LABEL_SCHEMA = {"doc_id": "bigint", "quality": "int"}


def index_vector(word: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the word's signed random index vector and its unsigned counterpart."""
    columns, signs = map(
        np.ravel, _hashes_to_index_vectors(_hash_tokens([word.encode()])[0], 24)
    )
    return np.bincount(columns, signs, 24), np.bincount(columns, minlength=24)


def test_word_vectors_match_reference_with_and_without_broadcast(spark):
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randint(1, 60)).split() for _ in range(60)] + [[]]
    signed, unsigned = (
        {w: index_vector(w)[n] for words in texts for w in words} for n in (0, 1)
    )
    context = {word: np.zeros(24) for word in signed}
    for words in texts:
        for i, word in enumerate(words):
            context[word] += sum(
                signed[w] for w in words[max(i - 2, 0) : i] + words[i + 1 : i + 3]
            )
    normalized = {
        w: np.rint(QUANTIZATION_SCALE * v / max(np.linalg.norm(v), 1))
        / QUANTIZATION_SCALE
        for w, v in context.items()
    }

    def mean_pool(words: list[str]) -> np.ndarray:
        parts = ((signed, words), (unsigned, set(words)), (normalized, words))
        sums = [
            sum((table[word] for word in tokens), np.zeros(24))
            for table, tokens in parts
        ]
        return np.concatenate(sums) / max(len(words), 1)

    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    vectors = fit_word_vectors(docs.repartition(3))
    assert vectors.table.count() == len(context)
    for threshold in ("-1", "3000", "1000000"):
        with settings(spark, {BROADCAST_BYTES_KEY: threshold}):
            actual = values(vectors.pool(docs), "inputs")
        assert np.allclose(actual, list(map(mean_pool, texts)), atol=1e-6)


def test_mlp_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs[:, 0] * inputs[:, 1] > 0).astype(float)
    network = fit_mlp(inputs[:2000], labels[:2000])
    assert ((network.probabilities(inputs[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(len(logits)) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)


def test_predicts_held_out_labels_without_leakage(spark, small_dir, tmp_path):
    scores = (
        queries.quality_scores(spark, small_dir).toArrow().sort_by("doc_id").to_pandas()
    )
    labelled = scores.merge(read_input(small_dir, "labels").to_pandas())
    held_out = labelled[labelled.held_out]
    assert len(scores) == 1000 and (scores.predicted == (scores.score >= 0.3)).all()
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert held_out.predicted[held_out.quality == 0].mean() < 0.3

    flipped = labelled.assign(
        quality=labelled.quality ^ labelled.held_out.astype("int32")
    )
    flipped[list(LABEL_SCHEMA)].to_parquet(tmp_path / "labels.parquet")
    text_only_docs = read_input(small_dir, "documents").select(["doc_id", "text"])
    pq.write_table(text_only_docs, tmp_path / "documents.parquet")
    rerun_scores = values(queries.quality_scores(spark, str(tmp_path)), "score")
    assert rerun_scores == pytest.approx(list(scores.score))


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    texts = [
        generate_text(rng, 80).replace(" ", " " if n % 2 else "$$$ ")
        for n in range(120)
    ]
    edge_case_rows = [
        (None, texts[1]),
        (1, texts[1]),
        (200, None),
        (201, ""),
        (202, generate_text(rng, 100_000)),
    ]
    docs = make_documents(spark, [*enumerate(texts), *edge_case_rows])
    edge_case_labels = [(None, 1), (0, 1), (100, None), (101, 7), (999, 0)]
    labels = make_df_with_extra_columns(
        spark, LABEL_SCHEMA, [*((n, n % 2) for n in range(100)), *edge_case_labels]
    )
    model = train_quality_classifier(docs, labels, max_training_rows=90)
    scores = dict(
        values(model.with_score(docs.withColumn("score", docs.text)), "doc_id", "score")
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert (scores[None], scores[200]) == pytest.approx((scores[1], scores[201]))
    unlabelled = model.accepted(docs.where("doc_id BETWEEN 100 AND 119"))
    assert values(unlabelled, "doc_id") == list(range(101, 120, 2))
    assert_extra_columns_preserved(unlabelled)


def test_score_is_constant_with_fewer_than_two_classes(spark):
    docs = make_documents(spark, [(1, "a"), (2, "b")])
    for labels, expected in (([], 0.5), ([(1, 1), (2, 1)], 0.75)):
        model = train_quality_classifier(
            docs, make_df_with_extra_columns(spark, LABEL_SCHEMA, labels)
        )
        assert values(model.with_score(docs), "score") == pytest.approx([expected] * 2)
    empty_df = docs.limit(0)
    assert (
        train_quality_classifier(
            empty_df, make_df_with_extra_columns(spark, LABEL_SCHEMA, [])
        )
        .accepted(empty_df)
        .isEmpty()
    )
