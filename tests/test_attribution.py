"""Test exact feature group attribution against brute-force Shapley values."""

import json
import math
import random
from collections.abc import Callable
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.linalg import Vectors
from flightlens.models.explanation import (
    SCORE_COLUMNS,
    explain_predictions,
    explain_scores,
)
from flightlens.models.inputs import (
    DEPLOYED_METADATA,
    ModelMetadata,
    group_model_inputs,
)
from flightlens.models.scoring import MODEL_OUTPUTS
from flightlens.models.training import MOST_TREES, TrainedModels
from flightlens.models.trees import TreeModels
from flightlens.queries import predictions
from tests.building import make_df, read_input, values
from tests.comparing import connect_duckdb, run_sql_definition


def shapley_values(
    score: Callable, row: pd.Series, background: pd.DataFrame, groups: dict
) -> dict:
    """Compute Shapley values by scoring every coalition of groups on every background row."""

    @cache
    def coalition_value(coalition: frozenset) -> float:
        fixed = {
            name: row[name]
            for group in coalition
            for name in groups[group]
            if name in row
        }
        return np.mean(
            score(
                {
                    name: fixed.get(name, background[name].to_numpy())
                    for name in background
                }
            )
        )

    def shapley_value(group: str) -> float:
        others = groups.keys() - {group}
        coalitions = (
            frozenset(s)
            for size in range(len(groups))
            for s in combinations(others, size)
        )
        marginals = (
            (coalition_value(s | {group}) - coalition_value(s))
            / math.comb(len(others), len(s))
            for s in coalitions
        )
        return sum(marginals) / len(groups)

    with np.errstate(all="ignore"):
        return {group: shapley_value(group) for group in groups}


def make_tree_scorer(trees: list[dict], model_name: str) -> Callable:
    def score(inputs: dict) -> np.ndarray:
        total = 0.0
        for tree in (tree for tree in trees if tree["model_name"] == model_name):
            splits = enumerate(zip(tree["split_features"], tree["split_borders"]))
            leaf_index = sum(
                2**n * (inputs.get(feature, 0) > border)
                for n, (feature, border) in splits
                if border is not None
            )
            leaf_values = np.array(
                [value or 0.0 for value in tree["leaf_values"]] + [0.0]
            )
            total = total + leaf_values[np.minimum(leaf_index, len(leaf_values) - 1)]
        return total

    return score


def assert_matches_exact_shapley(
    attributions, trees: list[dict], features: pd.DataFrame, groups: dict, flight_ids
) -> None:
    actual = attributions.set_index(["flight_id", "feature_group"])
    for flight_id in flight_ids:
        for model, column in SCORE_COLUMNS.items():
            exact = shapley_values(
                make_tree_scorer(trees, model),
                features.loc[flight_id],
                features,
                groups,
            )
            expected = {
                group: value if np.isfinite(value) else 0
                for group, value in exact.items()
            }
            assert actual.loc[flight_id, column].to_dict() == pytest.approx(
                expected, abs=1e-9
            )


@pytest.mark.parametrize("numbers_per_pass", [10**6, 300])
def test_random_incomplete_trees_match_exact_shapley(spark, numbers_per_pass):
    rng = random.Random(0)
    feature_names = [*"abcdef", "unknown"]
    groups = {"it's": "ab", "b": "c", "c": "de", "d": "f", "e": "g"}
    trees = [
        {
            "tree_id": tree_id,
            "model_name": [*MODEL_OUTPUTS][tree_id % 3],
            "split_features": rng.choices(feature_names, k=depth),
            "split_borders": rng.choices([-1, 0, 0.5, 1, None], k=depth),
            "leaf_values": [rng.gauss(0, 1) for _ in range(rng.choice([2**depth, 3]))],
        }
        for tree_id, depth in enumerate(rng.choices(range(7), k=45))
    ]
    # The infinite leaf is only reached when a rare value of g is combined with another row's a.
    rare_splits = {"split_features": ["g", "a"], "split_borders": [5, 0]}
    trees[2] |= rare_splits | {"leaf_values": [0, 0, 0, math.inf]}
    features_pdf = pd.DataFrame(
        [{name: rng.choice([-2.0, 0, 1, 2]) for name in "abcdefg"} for _ in range(12)]
    )
    features_pdf["c"] = features_pdf["a"]
    features_pdf.loc[0, ["g", "a"]] = 9, -2
    metadata = ModelMetadata(tuple(features_pdf), ())
    models = TreeModels.load(
        make_df(spark, "model_trees", trees), metadata, numbers_per_pass
    )
    features_df = spark.createDataFrame(features_pdf.reset_index(names="flight_id"))
    attributions = explain_scores(features_df, models, groups).toPandas()
    assert_matches_exact_shapley(
        attributions, trees, features_pdf, groups, features_pdf.index
    )
    assert (
        0
        < (attributions.groupby("flight_id").reg_minutes.any()).sum()
        < len(features_pdf)
    )


def test_boosted_trees_stop_early_and_match_exact_shapley(spark):
    flights_df = spark.range(1500, numPartitions=2).selectExpr(
        "id AS flight_id",
        "'HUB' AS airport_iata",
        "timestamp_seconds(60 * id) AS sched_utc",
        "double(id % 3) AS hub_snow_any",
        "double(id % 5) AS hub_dep_cnt_pm1h",
        "double(id % 7) AS prev_delay_min_safe",
        "int((id % 3 > 0 AND id % 5 > 1) <> (pmod(hash(id), 4) = 0)) AS y_bin15",
        "0 AS y_bin30",
        "0D AS y_delay_min",
    )
    metadata = ModelMetadata(tuple(flights_df.columns[3:6]), ())
    models = TrainedModels.fit(flights_df, ["bin15"], "boosted_trees", metadata)
    model = models.models["bin15"]
    assert 1 <= model.getNumTrees < MOST_TREES // 2

    sample_df = flights_df.where("flight_id < 12")
    features_pdf = np.sqrt(
        sample_df.toPandas().set_index("flight_id")[list(metadata.inputs)]
    )
    margin = cache(
        lambda *feature_values: 2 * model.predictRaw(Vectors.dense(feature_values))[1]
    )
    groups = {
        group: inputs
        for group, inputs in group_model_inputs(metadata).items()
        if inputs
    }
    attributions = (
        explain_predictions(sample_df, models, sample_df)
        .toPandas()
        .set_index("flight_id")
    )
    for flight_id, row in features_pdf.iterrows():
        exact = shapley_values(
            lambda x: np.vectorize(margin)(*x.values()), row, features_pdf, groups
        )
        actual = {
            group: attributions.loc[flight_id, f"{group}_contribution"]
            for group in groups
        }
        assert actual == pytest.approx(exact)
    expected = values(models.predict(sample_df), "p_delay_15")
    assert list(attributions.sort_index().p_delay_15) == pytest.approx(expected)


def test_explain_model_set_decomposes_deployed_scores(spark, tiny_dir):
    trees = read_input(tiny_dir, "model_trees").to_pylist()
    inputs = (
        run_sql_definition(connect_duckdb(tiny_dir), "numeric_inputs")
        .to_pandas()
        .set_index("flight_id")
    )
    split_features = {name for tree in trees for name in tree["split_features"]}
    features_pdf = (
        inputs[sorted(split_features & set(inputs))]
        .astype(float)
        .fillna(0)
        .sort_index()
    )
    attributions = predictions.explain_model_set(spark, tiny_dir).toPandas()
    groups = group_model_inputs(DEPLOYED_METADATA)
    assert len(groups) == 9 and len(attributions) == 9 * len(features_pdf)
    assert_matches_exact_shapley(
        attributions,
        trees,
        features_pdf,
        groups,
        features_pdf.index[[0, len(features_pdf) // 2]],
    )

    per_flight = attributions.groupby("flight_id")
    scores = {
        model: make_tree_scorer(trees, model)(dict(features_pdf.items()))
        for model in MODEL_OUTPUTS
    }
    for model, column in SCORE_COLUMNS.items():
        assert np.allclose(
            per_flight[column].sum(), scores[model] - scores[model].mean()
        )
    assert list(per_flight.pred_delay_15.max()) == list(
        1 / (1 + np.exp(-scores["bin15"])) >= 0.25
    )
