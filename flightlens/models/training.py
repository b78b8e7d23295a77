"""Train, save and load the three delay models with MLlib.

The default method is additive: logistic and linear regression on the encoded features, which take
about a dozen cheap passes over the data. Gradient-boosted trees capture feature interactions, at
the cost of several passes per tree. Boosting uses early stopping, with the most recent fifth of the
training data held out for validation.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from fractions import Fraction
from functools import partial
from itertools import accumulate
from typing import Literal

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flightlens.concurrency import run_concurrently
from flightlens.functions.delays import MINOR_DELAY
from flightlens.functions.numbers import (
    clip,
    compiled_apart,
    double,
    logistic,
    balanced_sum,
)
from flightlens.functions.times import EPOCH, timestamp_literal, utc_date
from flightlens.models.encoding import FOLD, Encoder
from flightlens.models.forest import Forest, Split, Tree
from flightlens.models.inputs import METADATA_FILE, TRAINING_METADATA, ModelMetadata
from flightlens.models.scoring import (
    CLASSIFIER_LABELS,
    MODEL_OUTPUTS,
    REGRESSOR,
    MissingModelError,
    read_metadata,
    write_metadata,
)
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.labels import DELAY_RANGE, LABEL_COLUMNS
from flightlens.operators.periods import Periods
from flightlens.sources.folders import Folder
from flightlens.sources.scratch import cached

TrainingMethod = Literal["additive", "boosted_trees"]

ALL_MODELS = tuple(MODEL_OUTPUTS)
# Boosting trains on this earliest fraction of flights, validates on the rest, and caps tree count.
FITTED_SHARE, MOST_TREES = Fraction(4, 5), 100
# Spark config key for the approximate number of vectorized training rows per task.
ROWS_PER_TASK_SETTING = "spark.flightlens.training.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 100_000
# Matches one node in an MLlib tree's debug string. The indentation gives the node's depth.
_TREE_NODE_PATTERN = re.compile(
    r"^  ( *)(?:(If|Else) \(feature (\d+) \S+ (\S+)\)|Predict: (\S+))$", re.MULTILINE
)


def compute_split_times(
    flights: DataFrame, quantiles: Sequence[Fraction]
) -> list[datetime]:
    """Return the exact scheduled time at each quantile of the flights.

    Daily counts identify the day that contains each quantile, so only those days need ranking.
    """
    dated_df = select_columns(
        flights, "sched_utc", day=f"unix_date({utc_date('sched_utc')})"
    )
    daily_counts = sorted(dated_df.groupBy("day").count().collect())
    if not daily_counts:
        raise ValueError("no flight has a known delay")
    cumulative_counts = [0, *accumulate(count for _, count in daily_counts)]
    targets = []
    for quantile in quantiles:
        rank = math.ceil(quantile * cumulative_counts[-1])
        day_index = bisect_left(cumulative_counts, rank) - 1
        targets.append(
            (daily_counts[day_index].day, rank - cumulative_counts[day_index])
        )

    target_days_df = dated_df.filter(col("day").isin([day for day, _ in targets]))
    ranked_df = with_columns(
        aggregate_by(target_days_df, ["day", "sched_utc"], n="count(*)"),
        reached="sum(n) OVER (PARTITION BY day ORDER BY sched_utc)",
    )
    cutoff_exprs = (
        f"min(sched_utc) FILTER (WHERE day = {day} AND reached >= {n})"
        for day, n in targets
    )
    cutoffs = ranked_df.selectExpr(
        *(f"unix_micros({expr})" for expr in cutoff_exprs)
    ).first()
    return [EPOCH + timedelta(microseconds=cutoff) for cutoff in cutoffs]


@dataclass(frozen=True)
class TrainedModels:
    """Some or all of the three models, with their shared feature encoder."""

    encoder: Encoder
    method: TrainingMethod
    models: dict[str, Model]

    @property
    def metadata(self) -> ModelMetadata:
        return self.encoder.metadata

    @classmethod
    def fit(
        cls,
        training_df: DataFrame,
        names: Sequence[str] = ALL_MODELS,
        method: TrainingMethod = "additive",
        metadata: ModelMetadata = TRAINING_METADATA,
    ) -> TrainedModels:
        """Fit the models on labeled rows whose missing history features have not been imputed.

        The regressor trains on delayed flights only. It fits log minutes, so its predictions
        approximate the median delay, which keeps the absolute error low.
        """
        encoder = Encoder.fit(training_df, metadata, FOLD)
        encoded_df = _repartition_training_rows(
            encoder.with_numbers(training_df, FOLD), training_df
        )
        vectors_df = encoded_df.select(
            encoder.vector().alias("_vector"), "sched_utc", *LABEL_COLUMNS
        )

        def fit_model(name: str) -> Model:
            if name == REGRESSOR:
                df = vectors_df.filter(f"y_delay_min >= {MINOR_DELAY}")
                label_expr = "ln(y_delay_min)"
            else:
                df = vectors_df
                label_expr = CLASSIFIER_LABELS[name]
            estimator = _build_estimator(name, method)
            labeled_df = with_columns(df, label=label_expr)
            if method == "additive":
                return estimator.fit(labeled_df)
            return _fit_with_early_stopping(estimator, labeled_df)

        with cached(vectors_df):
            fit_tasks = (partial(fit_model, name) for name in names)
            models = run_concurrently(training_df.sparkSession, *fit_tasks)
        return cls(encoder, method, dict(zip(names, models)))

    def predict(self, features: DataFrame) -> DataFrame:
        """Add a prediction column for each model."""
        df = self.encoder.with_numbers(features)
        if self.method == "additive":
            prediction_exprs = {
                MODEL_OUTPUTS[name]: self._formula(name) for name in self.models
            }
            df = with_columns(df, **prediction_exprs)
        else:
            df = df.withColumn("_vector", self.encoder.vector())
            for name in self.models:
                df = self._transform(df, name)
        df = df.drop("_vector", *self.encoder.columns)
        if REGRESSOR not in self.models:
            return df
        return with_columns(
            df, minutes_pred=clip("exp(minutes_pred)", MINOR_DELAY, DELAY_RANGE[1])
        )

    def forest(self, names: Sequence[str]) -> Forest:
        """Convert boosted models to a ``Forest`` over the encoded columns.

        The outputs are log-odds for the classifiers and log minutes for the regressor.
        """
        trees = {}
        for name in names:
            # The classifiers' loss is defined on half the log-odds.
            model = self.models[name]
            scale = 1 if name == REGRESSOR else 2
            for tree, weight in zip(model.trees, model.treeWeights):
                for levels, leaf_index, value in _iter_leaf_paths(
                    tree.toDebugString, self.metadata.inputs
                ):
                    empty_tree = Tree(
                        MODEL_OUTPUTS[name], levels, np.zeros(1 << len(levels))
                    )
                    trees.setdefault((name, levels), empty_tree).leaves[leaf_index] += (
                        scale * weight * value
                    )
        input_columns = dict(zip(self.metadata.inputs, self.encoder.columns))
        return Forest(
            [MODEL_OUTPUTS[name] for name in names], [*trees.values()], input_columns
        )

    def _formula(self, name: str) -> str:
        """Build a SQL expression that scores an additive model without assembling vectors."""
        model = self.models[name]
        terms = (
            f"{double(w)} * {x}"
            for w, x in zip(model.coefficients, self.encoder.columns)
        )
        score = compiled_apart(balanced_sum([double(model.intercept), *terms]))
        return score if name == REGRESSOR else logistic(score)

    def _transform(self, rows: DataFrame, name: str) -> DataFrame:
        output_col = (
            col("prediction")
            if name == REGRESSOR
            else vector_to_array("probability")[1]
        )
        scored_df = (
            self.models[name]
            .transform(rows)
            .withColumn(MODEL_OUTPUTS[name], output_col)
        )
        return scored_df.drop("rawPrediction", "probability", "prediction")

    def save(self, folder: str) -> None:
        """Save to a new folder. The metadata is written last and acts as the completion marker."""
        spark = self.encoder.effects.sparkSession
        run_concurrently(
            spark,
            lambda: self.encoder.baselines.write.parquet(f"{folder}/baselines"),
            lambda: self.encoder.effects.write.parquet(f"{folder}/effects"),
            *(
                partial(model.save, f"{folder}/{name}")
                for name, model in self.models.items()
            ),
        )
        write_metadata(
            spark, folder, self.metadata.to_document() | {"method": self.method}
        )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, names: Sequence[str] = ALL_MODELS
    ) -> TrainedModels:
        """Load saved models. Raises if a requested model or the metadata is missing."""
        metadata_doc = read_metadata(spark, f"{folder}/{METADATA_FILE}")
        if missing := [
            name for name in names if not Folder(spark, f"{folder}/{name}").exists()
        ]:
            raise MissingModelError(f"{folder} lacks {', '.join(missing)}")
        method = metadata_doc["method"]
        baselines_df, effects_df, *models = run_concurrently(
            spark,
            *(
                partial(spark.read.parquet, f"{folder}/{name}")
                for name in ("baselines", "effects")
            ),
            *(
                partial(_get_model_class(name, method).load, f"{folder}/{name}")
                for name in names
            ),
        )
        encoder = Encoder(
            ModelMetadata.from_document(metadata_doc), baselines_df, effects_df
        )
        return cls(encoder, method, dict(zip(names, models)))


def _repartition_training_rows(
    encoded_df: DataFrame, training_df: DataFrame
) -> DataFrame:
    """Repartition the encoded training rows to bound the partition size.

    Scans are split by file size, but a feature vector is ten times larger than the row on disk.
    Call this after all joins, since a non-broadcast join reshuffles the rows by its join key.
    Partitioning by period co-locates flights with the same weather, which keeps shuffle compression
    consistent at any data volume.
    """
    max_rows = int(
        training_df.sparkSession.conf.get(
            ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)
        )
    )
    return (
        Periods.of(training_df, max_rows).deal(encoded_df)
        if training_df.count() > max_rows
        else encoded_df
    )


def _fit_with_early_stopping(estimator: Estimator, labeled_df: DataFrame) -> Model:
    (cutoff,) = compute_split_times(labeled_df, [FITTED_SHARE])
    flagged_df = with_columns(
        labeled_df, validates=f"sched_utc > {timestamp_literal(cutoff)}"
    )
    if not flagged_df.filter("validates").isEmpty():
        estimator.setParams(validationIndicatorCol="validates", validationTol=1e-3)
    return estimator.fit(flagged_df)


def _iter_leaf_paths(
    debug_string: str, inputs: Sequence[str]
) -> Iterator[tuple[tuple, int, float]]:
    """Yield each leaf as a symmetric tree: the splits on its path, its leaf index and its value."""
    path: list[tuple[Split, bool]] = []
    for indent, branch, feature_index, threshold, value in _TREE_NODE_PATTERN.findall(
        debug_string
    ):
        del path[len(indent) :]
        if branch:
            path.append(
                (Split(inputs[int(feature_index)], float(threshold)), branch == "Else")
            )
        else:
            leaf_index = sum(
                is_right << level for level, (_, is_right) in enumerate(path)
            )
            yield tuple((split,) for split, _ in path), leaf_index, float(value)


def _build_estimator(name: str, method: TrainingMethod) -> Estimator:
    gbt_params = dict(
        maxIter=MOST_TREES, maxDepth=4, stepSize=0.2, minInstancesPerNode=20, seed=42
    )
    match method, name == REGRESSOR:
        case "additive", False:
            estimator = LogisticRegression(family="binomial", regParam=0.05, tol=1e-3)
        case "additive", True:
            estimator = LinearRegression(regParam=0.05)
        case "boosted_trees", False:
            estimator = GBTClassifier(**gbt_params)
        case "boosted_trees", True:
            estimator = GBTRegressor(**gbt_params)
        case _:
            raise ValueError(f"unknown method {method}")
    return estimator.setFeaturesCol("_vector")


def _get_model_class(name: str, method: TrainingMethod) -> type[Model]:
    if method == "additive":
        return LinearRegressionModel if name == REGRESSOR else LogisticRegressionModel
    return GBTRegressionModel if name == REGRESSOR else GBTClassificationModel
