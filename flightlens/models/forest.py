"""Evaluate ensembles of symmetric (oblivious) trees as columns, without a join or shuffle.

A symmetric tree tests one condition per level, and the results form the bits of the leaf index. A
small forest becomes a SQL expression that Spark compiles. A large one is too big for codegen, so it
is broadcast and evaluated on Arrow batches of only the inputs it uses: each input is binned once
against its distinct borders, and the trees compare bin indices. Both paths add the same leaves in
the same order, so their results are bit-identical.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from flightlens.functions.numbers import compiled_apart, double
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

# Session config: the maximum node count (trees plus splits) for compiling a forest to SQL.
COMPILED_NODES_SETTING = "spark.flightlens.forest.compiledNodes"
_DEFAULT_COMPILED_NODES = 256


class Split(NamedTuple):
    """The condition ``input > border``. The border must not be NaN."""

    input: str
    border: float


class Tree(NamedTuple):
    """A complete symmetric tree. Level n sets bit n of the leaf index if any split is true."""

    output: str
    levels: tuple[tuple[Split, ...], ...]
    leaves: np.ndarray


@dataclass(frozen=True, eq=False)
class Forest:
    """An additive tree ensemble in which each tree contributes to one of the ``outputs``.

    ``values`` maps each input to a SQL expression that is always finite.
    """

    outputs: Sequence[str]
    trees: Sequence[Tree]
    values: Mapping[str, str]

    def sums(self, spark: SparkSession) -> dict[str, Column]:
        """Return a column of summed leaf values for each output."""
        n_nodes = sum(1 + sum(map(len, tree.levels)) for tree in self.trees)
        if n_nodes <= int(
            spark.conf.get(COMPILED_NODES_SETTING, str(_DEFAULT_COMPILED_NODES))
        ):
            return {output: expr(self._formula(output)) for output in self.outputs}
        (forest_bc, columns), outputs = self._for_tasks(spark), list(self.outputs)

        @arrow_udf(", ".join(f"{output} double" for output in outputs))
        def sum_trees(*inputs: pa.Array) -> pa.Array:
            totals = {output: np.zeros(len(inputs[0])) for output in outputs}
            with np.errstate(all="ignore"):
                for tree, leaf_indices in forest_bc.value.leaves_reached(inputs):
                    totals[tree.output] += tree.leaves.take(leaf_indices)
            return pa.StructArray.from_arrays(totals.values(), outputs)

        sums_struct = sum_trees(*columns)
        return {output: sums_struct[output] for output in outputs}

    def leaf_counts(self, df: DataFrame) -> list[np.ndarray]:
        """Count the rows that reach each leaf, returning one array per tree."""
        forest_bc, columns = self._for_tasks(df.sparkSession)
        offsets = np.cumsum([0, *(len(tree.leaves) for tree in self.trees)])

        def count_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            partial_counts = np.zeros(offsets[-1], np.int64)
            for batch in batches:
                for offset, (tree, leaf_indices) in zip(
                    offsets, forest_bc.value.leaves_reached(batch.columns)
                ):
                    n_leaves = len(tree.leaves)
                    partial_counts[offset : offset + n_leaves] += np.bincount(
                        leaf_indices, minlength=n_leaves
                    )
            yield pa.record_batch(
                {
                    "leaf": np.flatnonzero(partial_counts),
                    "rows": partial_counts[partial_counts > 0],
                }
            )

        inputs = df.select(
            *(column.alias(f"input{i}") for i, column in enumerate(columns))
        )
        counts_df = (
            inputs.mapInArrow(count_leaves, "leaf long, rows long")
            .groupBy("leaf")
            .sum("rows")
        )
        counts = np.zeros(offsets[-1], np.int64)
        leaf_ids, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
        counts[leaf_ids] = totals
        return np.split(counts, offsets[1:])[:-1]

    def _formula(self, output: str) -> str:
        """Build the SQL for one output. Spark evaluates shared inputs and splits once per row."""

        def leaf_value_expr(tree: Tree) -> str:
            conditions = (
                " OR ".join(
                    f"{self.values[name]} > {double(border)}" for name, border in level
                )
                for level in tree.levels
            )
            leaf_index = " | ".join(
                f"IF({condition}, {1 << depth}, 0)"
                for depth, condition in enumerate(conditions)
            )
            return f"array({', '.join(map(double, tree.leaves))})[{leaf_index or 0}]"

        leaf_exprs = (
            leaf_value_expr(tree) for tree in self.trees if tree.output == output
        )
        return compiled_apart(" + ".join(["0D", *leaf_exprs]))

    def _for_tasks(self, spark: SparkSession) -> tuple[Broadcast, list[Column]]:
        """Broadcast the indexed forest and return it with its input columns.

        A constant column is appended so that a forest without splits still gets the row count.
        """
        distribute_library()
        input_names, indexed_forest = _IndexedForest.of(self.trees)
        input_exprs = [*(self.values[name] for name in input_names), "0D"]
        return spark.sparkContext.broadcast(indexed_forest), list(
            map(expr, input_exprs)
        )


def with_forest_outputs(df: DataFrame, forests: Iterable[Forest]) -> DataFrame:
    """Add or replace the output columns, summed over forests held in memory one at a time."""
    for i, forest in enumerate(forests):
        sums = forest.sums(df.sparkSession)
        if i:
            df, sums = materialize(df), {name: col(name) + sums[name] for name in sums}
        df = df.withColumns(sums)
    return df


class _IndexedForest(NamedTuple):
    """Sorted borders per input, and trees whose splits are (input index, border index) pairs."""

    borders: list[np.ndarray]
    trees: list[Tree]

    @classmethod
    def of(cls, trees: Sequence[Tree]) -> tuple[list[str], _IndexedForest]:
        borders, split_indices = defaultdict(list), {}
        for split in sorted(
            {split for tree in trees for level in tree.levels for split in level}
        ):
            borders[split.input].append(split.border)
            split_indices[split] = len(borders) - 1, len(borders[split.input]) - 1
        indexed_trees = [
            tree._replace(
                levels=[
                    [split_indices[split] for split in level] for level in tree.levels
                ]
            )
            for tree in trees
        ]
        return list(borders), cls(list(map(np.array, borders.values())), indexed_trees)

    def leaves_reached(
        self, inputs: Sequence[pa.Array]
    ) -> Iterator[tuple[Tree, np.ndarray]]:
        bin_indices = [
            np.searchsorted(borders, column.to_numpy()).astype(
                np.min_scalar_type(len(borders))
            )
            for borders, column in zip(self.borders, inputs)
        ]
        for tree in self.trees:
            leaf_indices = np.zeros(
                len(inputs[0]), np.min_scalar_type(len(tree.leaves) - 1)
            )
            for level in reversed(tree.levels):
                level_mask = reduce(
                    np.logical_or,
                    (bin_indices[i] > border_index for i, border_index in level),
                )
                leaf_indices += leaf_indices + level_mask.view(np.uint8)
            yield tree, leaf_indices
