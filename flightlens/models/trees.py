"""The deployed models: three ensembles of symmetric trees, stored as one table row per tree."""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from flightlens.functions.numbers import logistic
from flightlens.models.forest import Forest, Split, Tree, with_forest_outputs
from flightlens.models.inputs import DEPLOYED_METADATA, ModelMetadata, build_input_exprs
from flightlens.models.scoring import (
    CLASSIFIER_LABELS,
    MODEL_OUTPUTS,
    MissingModelError,
)
from flightlens.operators.columns import with_columns, aggregate_by

# Approximate number of split thresholds and leaf values loaded and broadcast per pass: 32 MB, or
# 56,000 trees of depth six. Larger models are scored in multiple passes.
MAX_VALUES_PER_PASS = 4_000_000


@dataclass(frozen=True)
class TreeModels:
    """The three tree ensembles, backed by the ``model_trees`` table."""

    trees: DataFrame
    metadata: ModelMetadata
    passes: int

    @classmethod
    def load(
        cls,
        model_trees_df: DataFrame,
        metadata: ModelMetadata = DEPLOYED_METADATA,
        max_values_per_pass: int = MAX_VALUES_PER_PASS,
    ) -> TreeModels:
        """Load the models and compute the number of passes. Raises if a model has no trees."""
        trees_df = model_trees_df.filter(col("model_name").isin(*MODEL_OUTPUTS))
        size_expr = "sum(1 + array_size(split_borders) + array_size(leaf_values))"
        model_sizes = dict(
            aggregate_by(trees_df, ["model_name"], numbers=size_expr).collect()
        )
        if missing := [name for name in MODEL_OUTPUTS if name not in model_sizes]:
            raise MissingModelError(f"no trees for {', '.join(missing)}")
        return cls(
            trees_df,
            metadata,
            math.ceil(sum(model_sizes.values()) / max_values_per_pass),
        )

    def predict(self, features_df: DataFrame) -> DataFrame:
        scored_df = with_forest_outputs(features_df, self.forests(features_df))
        probability_columns = (MODEL_OUTPUTS[name] for name in CLASSIFIER_LABELS)
        return with_columns(
            scored_df, **{name: logistic(name) for name in probability_columns}
        )

    def forests(self, features_df: DataFrame) -> Iterator[Forest]:
        """Yield one forest per scoring pass. Their outputs sum to log-odds and minutes."""
        input_exprs = build_input_exprs(features_df, self.metadata)
        available_inputs = set(self.metadata.numeric_inputs) & set(features_df.columns)
        for pass_index in range(self.passes):
            tree_rows = self._share(pass_index) if pass_index else self._first_share
            yield Forest(
                [*MODEL_OUTPUTS.values()],
                [_parse_tree(row, available_inputs) for row in tree_rows],
                input_exprs,
            )

    @cached_property
    def _first_share(self) -> list[Row]:
        return self._share(0)

    def _share(self, pass_index: int) -> list[Row]:
        batch_df = self.trees.filter(
            f"pmod(xxhash64(tree_id), {self.passes}) = {pass_index}"
        )
        return sorted(batch_df.collect(), key=lambda tree: tree.tree_id)


def _parse_tree(row: Row, available_inputs: Collection[str]) -> Tree:
    """Parse a ``model_trees`` row into a ``Tree``.

    Unavailable inputs and missing leaves default to 0, and a split without a threshold is false.
    Splits with a constant outcome are folded here. Splits that lead to an out-of-range leaf index
    all have the same effect, so they are merged into one level.
    """
    levels, out_of_range_splits, leaf_indices = [], [], [0]
    for bit, (feature, threshold) in enumerate(
        zip(row.split_features, row.split_borders)
    ):
        if threshold is None or math.isnan(threshold):
            continue
        if feature not in available_inputs:
            leaf_indices = [index + ((0 > threshold) << bit) for index in leaf_indices]
        elif 1 << bit >= len(row.leaf_values):
            out_of_range_splits.append(Split(feature, threshold))
        else:
            levels.append((Split(feature, threshold),))
            leaf_indices += [index + (1 << bit) for index in leaf_indices]
    value_by_index = dict(enumerate(row.leaf_values))
    leaves = [value_by_index.get(index) or 0.0 for index in leaf_indices]
    if out_of_range_splits:
        levels = [*levels, tuple(out_of_range_splits)]
        leaves = leaves + [0.0] * len(leaves)
    return Tree(MODEL_OUTPUTS[row.model_name], tuple(levels), np.array(leaves))
