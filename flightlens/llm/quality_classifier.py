"""Document quality classifier: a small calibrated MLP over pooled random-indexing word vectors.

Word vectors are summed over all texts and need no labels. The MLP is trained on a bounded sample of
labelled documents. A score depends only on ``text``, which is never truncated.

Null and empty texts pool to the zero vector and get its score. Null labels, labels other than 0 and
1, and labels with no matching document are ignored; an id with both labels counts as 0. Unless both
classes have examples, every text is scored with the smoothed positive rate, or 0.5 if there are no
labels. Rows are scored independently, so ids and duplicates do not matter. Empty input gives an
empty result.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, shiftrightunsigned, xxhash64

from flightlens.llm.network import MLPClassifier, fit_mlp
from flightlens.llm.partitioning import join_lookup, unique_column_name
from flightlens.llm.text import document_id, document_key
from flightlens.llm.word_vectors import WordVectors, fit_word_vectors
from flightlens.llm.worker_memory import releasing_memory
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True, eq=False)
class QualityClassifier:
    """A trained quality model. ``pooled`` holds the pooled vectors of the training ``corpus``."""

    vectors: WordVectors
    network: MLPClassifier
    corpus: DataFrame
    pooled: DataFrame

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``document`` key and ``score``, the probability of label 1."""
        distribute_library()
        network = self.network

        @arrow_udf("double")
        def quality_score(inputs: pa.Array) -> pa.Array:
            features = inputs.flatten().to_numpy().reshape(len(inputs), -1)
            return pa.array(network.probabilities(features))

        pooled = self.pooled if docs is self.corpus else self.vectors.pool(docs)
        return pooled.select("document", quality_score("inputs").alias("score"))

    def with_score(self, docs: DataFrame, output_col: str = "score") -> DataFrame:
        """Add or replace a column with the score."""
        return _join_scores(docs, self.scores(docs), output_col)

    def accepted(
        self, docs: DataFrame, threshold: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        score_col = unique_column_name(docs, "score")
        rejected = self.scores(docs).filter(col("score") < threshold)
        return (
            _join_scores(docs, rejected, score_col)
            .filter(col(score_col).isNull())
            .drop(score_col)
        )


def train_quality_classifier(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 40_000, seed: int = 0
) -> QualityClassifier:
    """Train on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality``).

    The MLP is fitted on at most ``max_training_rows`` labelled documents, sampled by a hash of
    their ids.
    """
    vectors = fit_word_vectors(docs)
    pooled = materialize(vectors.pool(docs))
    labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
    labelled = pooled.withColumn("doc_id", document_id(col("document"))).join(
        labels_by_doc.agg(F.min("quality").alias("label")), "doc_id"
    )
    # Oversample slightly, so little more than the sample is shuffled regardless of the task count.
    target_rows = max_training_rows + 8 * math.sqrt(max_training_rows) + 32
    fraction = target_rows / max(labelled.select("doc_id").distinct().count(), 1)
    sample_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 11) / float(1 << 53)
    sampled = (
        labelled.filter(sample_key < fraction)
        .select(sample_key.alias("draw"), "label", "inputs")
        .distinct()
    )
    train_df = sampled.orderBy("draw", "inputs").limit(max_training_rows)
    network = _fit_on_executor(train_df, vectors.pooled_width, seed)
    return QualityClassifier(vectors, network, docs, pooled)


def _join_scores(docs: DataFrame, scores: DataFrame, output_col: str) -> DataFrame:
    scores_by_key = scores.groupBy(col("document").alias("key")).agg(
        F.min("score").alias(output_col)
    )
    return join_lookup(
        docs, document_key(), materialize(scores_by_key), col("doc_id"), lit(96)
    )


def _fit_on_executor(
    train_df: DataFrame, num_features: int, seed: int
) -> MLPClassifier:
    """Fit the MLP on one executor, so the driver collects only the weights and not the sample."""

    def fit(batches: Iterable[pa.RecordBatch]) -> MLPClassifier:
        inputs = [np.empty(0, np.float32)]
        labels = [np.empty(0)]
        for batch in batches:
            inputs.append(batch["inputs"].flatten().to_numpy())
            labels.append(batch["label"].to_numpy())
        features = np.concatenate(inputs).reshape(-1, num_features)
        return fit_mlp(features, np.concatenate(labels), seed=seed)

    @releasing_memory
    def fit_and_serialize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"network": [pickle.dumps(fit(batches))]})

    model_rows = (
        train_df.coalesce(1).mapInArrow(fit_and_serialize, "network binary").collect()
    )
    return pickle.loads(model_rows[0].network) if model_rows else fit([])
