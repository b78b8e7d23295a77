"""Attribute model scores to feature groups.

A flight's score is the mean score of a background dataset plus one exact Shapley value per group.
For an additive model, that value is the sum of the group's terms. For deployed and boosted trees,
the ``shapley`` module computes it. No sampling is used, and the flights are not shuffled.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from flightlens.functions.numbers import (
    compiled_apart,
    double,
    finite_or,
    logistic,
    balanced_sum,
)
from flightlens.functions.text import quoted
from flightlens.models.forest import Forest, with_forest_outputs
from flightlens.models.inputs import FEATURE_GROUPS, group_model_inputs
from flightlens.models.scoring import MODEL_OUTPUTS, REGRESSOR, score_flights
from flightlens.models.shapley import (
    build_contribution_forest,
    contribution_column_name,
)
from flightlens.models.training import TrainedModels
from flightlens.models.trees import TreeModels
from flightlens.operators.columns import with_columns, select_columns, aggregate_by

FeatureGroups = Mapping[str, Sequence[str]]

# Output column for each model's contributions. Magnitudes below EPSILON are rounding error.
SCORE_COLUMNS = {
    "bin15": "bin15_log_odds",
    "bin30": "bin30_log_odds",
    REGRESSOR: "reg_minutes",
}
EPSILON = 1e-9


def explain_scores(
    features: DataFrame, models: TreeModels | TrainedModels, groups: FeatureGroups
) -> DataFrame:
    """Return one row per flight and ``feature_group`` with its contribution to each model's score.

    All input flights form the background, so a flight's contributions sum to its score minus the
    mean score. Non-finite contributions become 0. A trained regressor's score is in log minutes.
    ``pred_delay_15`` flags the flights predicted to be delayed. ``features`` is scanned twice.
    """

    def contribution_expr(name: str, group_index: int) -> str:
        column = contribution_column_name(MODEL_OUTPUTS[name], group_index)
        return f"IF(abs({column}) < {double(EPSILON)}, 0D, {finite_or(column, '0D')})"

    group_structs = ", ".join(
        f"struct({quoted(group)} AS feature_group, "
        f"{', '.join(f'{contribution_expr(name, i)} AS {column}' for name, column in SCORE_COLUMNS.items())})"
        for i, group in enumerate(groups)
    )
    contributions = _with_contributions(
        score_flights(features, models), models, features, groups, [*SCORE_COLUMNS]
    )
    return contributions.selectExpr(
        "flight_id", f"inline(array({group_structs}))", "pred_delay_15"
    )


def explain_predictions(
    features: DataFrame,
    models: TreeModels | TrainedModels,
    background: DataFrame,
    name: str = "bin15",
) -> DataFrame:
    """Return each flight's base log-odds, per-group contributions and resulting probability.

    ``top_group`` is the group with the largest positive contribution, or null if there is none.
    """
    groups = group_model_inputs(models.metadata)
    output = MODEL_OUTPUTS[name]
    group_columns = {
        _contribution_column(group): contribution_column_name(output, i)
        for i, group in enumerate(groups)
    }
    contributions = _with_contributions(features, models, background, groups, [name])
    breakdown = select_columns(
        contributions,
        "flight_id",
        base_log_odds=contribution_column_name(output, None),
        **group_columns,
    )
    max_contribution = f"array_max(array({', '.join(group_columns)}))"
    when_clauses = " ".join(
        f"WHEN {_contribution_column(group)} THEN {quoted(group)}" for group in groups
    )
    return with_columns(
        breakdown,
        **{output: logistic(balanced_sum(["base_log_odds", *group_columns]))},
        top_group=f"IF({max_contribution} > 0, CASE {max_contribution} {when_clauses} END, NULL)",
    )


def compute_group_importance(
    explained: DataFrame, groups: FeatureGroups = FEATURE_GROUPS
) -> DataFrame:
    """Return each group's percentage of the total absolute log-odds contribution.

    If all contributions are zero, the groups get equal shares.
    """
    columns = list(map(_contribution_column, groups))
    abs_totals = aggregate_by(
        explained, [], **{column: f"sum(abs({column}))" for column in columns}
    )
    stack_args = ", ".join(
        f"{quoted(group)}, {len(groups[group])}, "
        f"coalesce(try_divide(100 * {column}, {balanced_sum(columns)}), {double(100 / len(groups))})"
        for group, column in zip(groups, columns)
    )
    return abs_totals.selectExpr(
        f"stack({len(groups)}, {stack_args}) AS (feature_group, n_features, importance_pct)"
    )


def _contribution_column(group: str) -> str:
    return f"{group}_contribution"


def _with_contributions(
    features: DataFrame,
    models: TreeModels | TrainedModels,
    background: DataFrame,
    groups: FeatureGroups,
    model_names: Sequence[str],
) -> DataFrame:
    """Add the given models' contribution columns, named by ``contribution_column_name``."""
    if isinstance(models, TreeModels):
        outputs = [MODEL_OUTPUTS[name] for name in model_names]
        forests = (
            _select_outputs(forest, outputs) for forest in models.forests(features)
        )
    else:
        features, background = map(models.encoder.with_numbers, (features, background))
        if models.method == "additive":
            return with_columns(
                features,
                **_additive_contributions(models, background, groups, model_names),
            )
        forests = [models.forest(model_names)]
    feature_to_group = {
        name: i for i, inputs in enumerate(groups.values()) for name in inputs
    }
    contribution_forests = (
        build_contribution_forest(forest, background, feature_to_group, len(groups))
        for forest in forests
    )
    return with_forest_outputs(features, contribution_forests)


def _select_outputs(forest: Forest, outputs: Sequence[str]) -> Forest:
    return replace(
        forest, outputs=outputs, trees=[t for t in forest.trees if t.output in outputs]
    )


def _additive_contributions(
    models: TrainedModels,
    background: DataFrame,
    groups: FeatureGroups,
    model_names: Sequence[str],
) -> dict[str, str]:
    encoder, exprs = models.encoder, {}
    means = background.select(Summarizer.mean(encoder.vector())).first()[0]
    for name in model_names:
        model, output = models.models[name], MODEL_OUTPUTS[name]
        terms = {
            feature: f"{double(weight)} * ({column} - {double(mean)})"
            for feature, column, weight, mean in zip(
                models.metadata.inputs, encoder.columns, model.coefficients, means
            )
        }
        exprs[contribution_column_name(output, None)] = double(
            model.intercept + model.coefficients.dot(means)
        )
        for i, inputs in enumerate(groups.values()):
            exprs[contribution_column_name(output, i)] = compiled_apart(
                balanced_sum(["0D", *map(terms.get, inputs)])
            )
    return exprs
