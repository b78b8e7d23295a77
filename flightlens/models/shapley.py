"""Exact Shapley values for feature groups in a tree ensemble.

The value of a coalition of groups is a row's mean score when those groups' features come from the
row and all other features are taken jointly from a background row. A tree depends on both rows only
through the leaves they reach, so a single pass that counts background rows per leaf is sufficient.
Each group's Shapley value is then itself a tree, with the same splits and different leaf values.
Explaining any number of rows costs the same as scoring them with that forest, and requires no cross
join with the background data.
"""

import math
from collections.abc import Iterator, Mapping
from itertools import combinations, groupby

import numpy as np
from pyspark.sql import DataFrame

from flightlens.models.forest import Forest, Tree


def contribution_column_name(output: str, group: int | None) -> str:
    """Return the column name for a group's contribution, or the output's mean if group is None."""
    return f"_{output}_{'mean' if group is None else group}"


def build_contribution_forest(
    forest: Forest,
    background_df: DataFrame,
    group_by_input: Mapping[str, int],
    n_groups: int,
) -> Forest:
    """Build a forest with one ``contribution_column_name`` output per model output and group."""
    trees = [_split_levels_by_group(tree, group_by_input) for tree in forest.trees]
    leaf_counts = Forest(forest.outputs, trees, forest.values).leaf_counts(
        background_df
    )
    with np.errstate(all="ignore"):
        contribution_trees = [
            tree
            for pair in zip(trees, leaf_counts)
            for tree in _build_contribution_trees(*pair, group_by_input, n_groups)
        ]
    output_names = [
        contribution_column_name(output, g)
        for output in forest.outputs
        for g in (None, *range(n_groups))
    ]
    return Forest(output_names, contribution_trees, forest.values)


def _split_levels_by_group(tree: Tree, group_by_input: Mapping[str, int]) -> Tree:
    def get_group(split) -> int:
        return group_by_input[split.input]

    levels, leaf_indices = [], np.zeros(1, np.int64)
    for bit, level in enumerate(tree.levels):
        for _, splits in groupby(sorted(level, key=get_group), get_group):
            levels.append(tuple(splits))
            leaf_indices = np.concatenate([leaf_indices, leaf_indices | (1 << bit)])
    return Tree(tree.output, tuple(levels), tree.leaves[leaf_indices])


def _build_contribution_trees(
    tree: Tree,
    leaf_counts: np.ndarray,
    group_by_input: Mapping[str, int],
    n_groups: int,
) -> Iterator[Tree]:
    """Yield a constant tree for the mean, followed by the per-group contribution trees.

    Coalitions cover only the groups this tree splits on, since the others cannot change its value.
    """
    level_groups = [group_by_input[level[0].input] for level in tree.levels]
    players = sorted(set(level_groups))
    shape = (2,) * len(level_groups)
    leaves = tree.leaves.reshape(shape, order="F")
    leaf_probs = (leaf_counts / max(leaf_counts.sum(), 1)).reshape(shape, order="F")

    def compute_coalition_value(coalition: tuple[int, ...]) -> np.ndarray:
        coalition_axes = tuple(
            axis for axis, group in enumerate(level_groups) if group in coalition
        )
        background_axes = tuple(
            axis for axis, group in enumerate(level_groups) if group not in coalition
        )
        marginal_probs = leaf_probs.sum(coalition_axes, keepdims=True)
        return np.where(marginal_probs > 0, leaves * marginal_probs, 0).sum(
            background_axes, keepdims=True
        )

    shapley_values = {player: np.zeros(shape) for player in players}
    undefined_mask, n = np.zeros(shape, bool), len(players)
    for coalition in (
        subset for size in range(n + 1) for subset in combinations(players, size)
    ):
        value = compute_coalition_value(coalition)
        undefined_mask |= ~np.isfinite(value)
        for player in players:
            sign, n_others = (
                (1, len(coalition) - 1) if player in coalition else (-1, len(coalition))
            )
            shapley_values[player] += sign * value / (n * math.comb(n - 1, n_others))
    if undefined_mask.any():
        # Every coalition affects every Shapley value, so NaN also propagates to unused groups.
        shapley_values = {
            g: np.where(undefined_mask, np.nan, shapley_values.get(g, 0))
            for g in range(n_groups)
        }
    yield Tree(
        contribution_column_name(tree.output, None),
        (),
        np.ravel(compute_coalition_value(())),
    )
    for group, value in shapley_values.items():
        yield Tree(
            contribution_column_name(tree.output, group),
            tree.levels,
            value.ravel(order="F"),
        )
