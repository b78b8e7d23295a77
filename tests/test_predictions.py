"""Tests for scoring, cause attribution and what-if scenarios, using hand-computed values and a reference scorer."""

import math
import random
import re
from collections import defaultdict
from fractions import Fraction

import pyarrow as pa
import pytest
from flightlens.models.forest import COMPILED_NODES_SETTING
from flightlens.models.inputs import DEPLOYED_METADATA
from flightlens.models.scoring import MODEL_OUTPUTS, MissingModelError, score_flights
from flightlens.models.trees import TreeModels
from flightlens.operators.causes import SHARE_COLUMNS, with_cause
from flightlens.operators.scenarios import STANDARD_SCENARIOS
from flightlens.queries import predictions
from tests.building import make_df, read_input, settings, values
from tests.comparing import assert_tables_equal, connect_duckdb, run_sql_definition
from tests.test_execution import get_explain_output

NUMERIC_INPUT_SCHEMA = dict.fromkeys(DEPLOYED_METADATA.numeric_inputs, "double")


def score_row(trees: list[dict], inputs: dict) -> dict:
    """Compute reference scores for one flight in plain Python."""
    raw_scores = defaultdict(float)
    for tree in trees:
        splits = enumerate(zip(tree["split_features"], tree["split_borders"]))
        leaf_index = sum(
            2**n
            for n, (name, threshold) in splits
            if threshold is not None and (inputs.get(name) or 0) > threshold
        )
        raw_scores[tree["model_name"]] += (
            dict(enumerate(tree["leaf_values"])).get(leaf_index) or 0
        )
    p15, p30 = (1 / (1 + math.exp(-raw_scores[name])) for name in ("bin15", "bin30"))
    minutes = raw_scores["reg2_delay_ge5"]
    minutes_ui = (
        max(minutes, 30) if p30 >= 0.4 else max(minutes, 5) if p15 >= 0.3 else 0
    )
    return {
        "p_delay_15": p15,
        "p_delay_30": p30,
        "minutes_pred": minutes,
        "minutes_ui": minutes_ui,
    }


def compare_row(trees: list[dict], inputs: dict, overrides: dict) -> dict:
    baseline = score_row(trees, inputs)
    scenario = score_row(trees, inputs | overrides)
    decimal_places = {"p_delay_15": 4, "p_delay_30": 4, "minutes_ui": 1}
    return scenario | {
        f"delta_{name}": round(scenario[name] - baseline[name], n)
        for name, n in decimal_places.items()
    }


def assert_rows_equal(actual_df, expected: list[dict]) -> None:
    actual = actual_df.toArrow()
    assert expected
    assert_tables_equal(actual, pa.Table.from_pylist(expected, actual.schema))


class StubModels:
    """Pass-through stub for DataFrames that already contain the three model output columns."""

    metadata = DEPLOYED_METADATA

    def predict(self, features):
        return features


def test_delay_flags_determine_displayed_minutes(spark):
    schema = {"n": "int"} | dict.fromkeys(MODEL_OUTPUTS.values(), "double")
    outputs = [
        (1, 0.29, 0.39, 50),
        (2, 0.3, 0.1, 2),
        (3, 0.1, 0.4, 12),
        (4, math.nan, 0.9, math.inf),
    ]
    scored_df = score_flights(
        make_df(spark, schema, [dict(zip(schema, row)) for row in outputs]),
        StubModels(),
    )
    assert values(scored_df, "pred_delay_15", "pred_delay_30", "minutes_ui") == [
        (0, 0, 0),
        (1, 0, 5),
        (0, 1, 30),
        (0, 1, 30),
    ]


@pytest.mark.parametrize("numbers_per_pass", [10**6, 2000])
def test_trees_with_missing_values_match_reference_scorer(spark, numbers_per_pass):
    rng = random.Random(3)
    feature_names = [
        *DEPLOYED_METADATA.numeric_inputs,
        "movement",
        "no such input",
        None,
    ]
    trees = [
        {
            "tree_id": tree_id,
            "model_name": rng.choice([*MODEL_OUTPUTS, "retired"]),
            "split_features": rng.choices(feature_names, k=depth),
            "split_borders": rng.choices([-1, 0, 1, None], k=rng.choice([depth, 2])),
            "leaf_values": rng.choices(
                [-0.25, 0.125, None], k=rng.choice([2**depth, 3, 0])
            ),
        }
        for tree_id, depth in enumerate(rng.choices(range(7), k=600))
    ]
    rows = [
        {name: rng.choice([-2, 0, 1, 2, None]) for name in NUMERIC_INPUT_SCHEMA}
        for _ in range(20)
    ]
    features_df = make_df(
        spark,
        {"n": "int"} | NUMERIC_INPUT_SCHEMA,
        [row | {"n": n} for n, row in enumerate(rows)],
    )
    models = TreeModels.load(
        make_df(spark, "model_trees", trees), DEPLOYED_METADATA, numbers_per_pass
    )
    assert (models.passes > 1) == (numbers_per_pass == 2000)
    expected = [{"n": n} | score_row(trees, row) for n, row in enumerate(rows)]
    assert_rows_equal(score_flights(features_df, models).select(*expected[0]), expected)


def test_large_ensemble_is_scored_in_one_udf_without_shuffle(spark):
    rng = random.Random(4)
    trees = [
        {
            "tree_id": tree_id,
            "model_name": rng.choice([*MODEL_OUTPUTS]),
            "split_features": rng.choices(DEPLOYED_METADATA.numeric_inputs, k=6),
            "split_borders": rng.choices(
                [0.3, 0.5, 0.7, math.nan, math.inf, -math.inf], k=6
            ),
            "leaf_values": [rng.gauss(0, 0.02) for _ in range(64)],
        }
        for tree_id in range(6000)
    ]
    trees[0] |= {"split_features": [None] * 70, "split_borders": [-1] * 70}
    rows = [
        {name: rng.random() for name in NUMERIC_INPUT_SCHEMA} | {"n": n}
        for n in range(10)
    ]
    models = TreeModels.load(make_df(spark, "model_trees", trees))
    scored_df = score_flights(
        make_df(spark, {"n": "int"} | NUMERIC_INPUT_SCHEMA, rows), models
    )
    expected = [{"n": row["n"]} | score_row(trees, row) for row in rows]
    assert_rows_equal(scored_df.select(*expected[0]), expected)
    plan = get_explain_output(scored_df)
    assert plan.count("ArrowEvalPython") == 1 and not re.search(
        "Exchange|FileScan", plan
    )


def test_compiled_and_batched_predictions_are_identical(spark, tiny_dir):
    rng, trees = random.Random(5), read_input(tiny_dir, "model_trees").to_pylist()
    trees = [
        tree | {"leaf_values": [v / 3 for v in tree["leaf_values"][:7]]}
        for tree in trees
    ]
    thresholds = [threshold for tree in trees for threshold in tree["split_borders"]]
    rows = [
        {
            name: rng.choice([*thresholds, None, math.inf])
            for name in NUMERIC_INPUT_SCHEMA
        }
        for _ in range(50)
    ]
    features_df = make_df(
        spark,
        {"n": "int"} | NUMERIC_INPUT_SCHEMA,
        [row | {"n": n} for n, row in enumerate(rows)],
    )
    models = TreeModels.load(make_df(spark, "model_trees", trees))
    compiled_df = models.predict(features_df.repartition(2))
    with settings(spark, {COMPILED_NODES_SETTING: "0"}):
        batched_df = models.predict(features_df)
    assert "Python" not in get_explain_output(
        compiled_df
    ) and "Python" in get_explain_output(batched_df)
    assert values(compiled_df, *MODEL_OUTPUTS.values()) == values(
        batched_df, *MODEL_OUTPUTS.values()
    )


def test_missing_model_raises_error(spark, tiny_dir):
    trees_df = make_df(
        spark, "model_trees", read_input(tiny_dir, "model_trees").to_pylist()
    )
    with pytest.raises(MissingModelError, match="bin30"):
        TreeModels.load(trees_df.filter("model_name <> 'bin30'"))


def test_delay_cause_attribution(spark):
    late_inbound = {
        "prev_delay_min_safe": 45,
        "prev_late15_safe": 1,
        "prev_late30_safe": 1,
    }
    congested_hub = {
        f"hub_{direction}_cnt_pm{hours}h": 60
        for direction in ("dep", "arr")
        for hours in (1, 2)
    }
    cases = [
        (late_inbound | {"sched_hour_utc": 7}, ("Reactionary", 0, 77, 0, 0, 23)),
        (
            congested_hub | {"wx_hub_weather_code": 75, "other_snow_any": 1},
            ("Congestion", 56, 0, 44, 0, 0),
        ),
        (
            {"prev_delay_min_safe": -9, "sched_hour_utc": 7},
            ("Historical", 0, -50, 0, 0, 150),
        ),
        ({"other_wind_strong": 1, "sched_hour_utc": 7}, ("Weather", 50, 0, 0, 0, 50)),
        (
            {"minutes_ui": 30, "wx_other_precipitation": math.nan},
            ("Reactionary", 0, 100, 0, 0, 0),
        ),
        ({"wx_hub_snowfall": -math.inf}, ("Congestion", 0, 0, 100, 0, 0)),
        (late_inbound | {"minutes_ui": 0}, (None,) * 6),
    ]
    schema = (
        dict.fromkeys(("n", "minutes_ui", "y_delay_min", "sched_hour_utc"), "double")
        | NUMERIC_INPUT_SCHEMA
    )
    rows = [{"n": n, "minutes_ui": 10} | inputs for n, (inputs, _) in enumerate(cases)]
    causes_df = with_cause(make_df(spark, schema, rows))
    assert values(causes_df, "ml_cause", *SHARE_COLUMNS.values()) == [
        expected for _, expected in cases
    ]


@pytest.fixture(scope="module")
def open_inputs(small_dir) -> dict[int, dict]:
    """Return the model inputs of every flight not yet completed, keyed by flight ID."""
    conn = connect_duckdb(small_dir)
    is_open = {
        row["flight_id"]: row["is_open"]
        for row in run_sql_definition(conn, "status_at_flights").to_pylist()
    }
    rows = run_sql_definition(conn, "numeric_inputs").to_pylist()
    return {row["flight_id"]: row for row in rows if is_open[row["flight_id"]]}


def test_scenario_impact_and_knock_ons_match_reference(spark, small_dir, open_inputs):
    conn = connect_duckdb(small_dir)
    trees = read_input(small_dir, "model_trees").to_pylist()
    downstream_by_flight = defaultdict(list)
    for departure in run_sql_definition(conn, "downstream_departures").to_pylist():
        downstream_by_flight[departure["flight_id"]].append(departure)

    expected_impacts, expected_knock_ons = [], []
    for request in run_sql_definition(conn, "apply_overrides").to_pylist():
        if request["flight_id"] in open_inputs:
            impact = request | compare_row(
                trees, open_inputs[request["flight_id"]], request
            )
            minutes = Fraction(impact["minutes_ui"])
            effects = [
                request
                | departure
                | {"added_min": round(minutes * Fraction(3, 5) ** departure["step_no"])}
                for departure in downstream_by_flight[request["flight_id"]]
            ]
            significant_effects = [
                effect for effect in effects if effect["added_min"] >= 5
            ]
            expected_knock_ons += significant_effects
            total_added_min = sum(effect["added_min"] for effect in significant_effects)
            expected_impacts.append(
                impact
                | {
                    "knock_on_flights": len(significant_effects),
                    "knock_on_min": total_added_min,
                }
            )

    assert_rows_equal(predictions.scenario_impact(spark, small_dir), expected_impacts)
    flight_numbers = dict(
        conn.sql("SELECT flight_id, number_raw FROM flights").fetchall()
    )
    for effect in expected_knock_ons:
        added_min = effect["added_min"]
        effect["severity"] = (
            "high" if added_min >= 25 else "moderate" if added_min >= 12 else "minor"
        )
        effect["next_number_raw"] = flight_numbers[effect["next_flight_id"]]
    assert_rows_equal(
        predictions.scenario_knock_ons(spark, small_dir), expected_knock_ons
    )


def test_scenario_sweep_matches_reference(spark, small_dir, open_inputs):
    storm_weather = {
        f"wx_hub_{name}": value for name, value in STANDARD_SCENARIOS["storm"].items()
    }
    storm_flags = (
        "hub_wind_strong",
        "hub_gust_strong",
        "hub_precip_any",
        "hub_snow_any",
    )
    traffic_counts = {
        "hub_dep": 90,
        "hub_arr": 90,
        "air_departure": 13.5,
        "air_arrival": 13.5,
    }
    overrides_by_scenario = {
        "unchanged": {},
        "storm": storm_weather | dict.fromkeys(storm_flags, 1),
        "late_inbound": {
            "prev_delay_min_safe": 60,
            "prev_late15_safe": 1,
            "prev_late30_safe": 1,
        },
        "heavy_traffic": {
            f"{name}_cnt_pm1h": count for name, count in traffic_counts.items()
        }
        | {f"{name}_cnt_pm2h": count * 5 / 3 for name, count in traffic_counts.items()},
    }
    trees = read_input(small_dir, "model_trees").to_pylist()
    expected = [
        {"flight_id": flight_id, "scenario_id": scenario}
        | compare_row(trees, inputs, overrides)
        for flight_id, inputs in open_inputs.items()
        for scenario, overrides in overrides_by_scenario.items()
    ]
    assert_rows_equal(predictions.scenario_sweep(spark, small_dir), expected)
