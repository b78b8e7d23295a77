"""Test drift between live and historical inputs against a pairwise Python reference."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from flightlens.models.drift import compute_input_drift
from flightlens.models.inputs import DEPLOYED_METADATA, ModelMetadata
from flightlens.queries import predictions
from flightlens.schemas import INPUT_SCHEMAS
from tests.building import make_df, read_input, write_inputs
from tests.comparing import connect_duckdb, run_sql_definition
from tests.test_streaming import run_definition_per_window


def assert_drift(
    result_df, live: pd.DataFrame, history: pd.DataFrame, hubs, input_names
) -> None:
    """Check the drift metrics against ``live`` and ``history``, the row-aligned imputed inputs."""
    actual = {(hub, name): metrics for hub, name, *metrics in result_df.collect()}
    assert actual.keys() == {(hub, name) for hub in hubs for name in input_names}
    for (hub, name), metrics in actual.items():
        live_values, history_values = (
            pdf[name].to_numpy(float)[np.array(hubs) == hub] for pdf in (live, history)
        )
        abs_diffs = np.where(
            abs(live_values - history_values) < 1e-9,
            0,
            abs(live_values - history_values),
        )
        a, b = (
            np.array([round(value, 6) for value in sample.tolist()])
            for sample in (live_values, history_values)
        )
        ks_distance = max(abs(np.mean(a <= x) - np.mean(b <= x)) for x in {*a, *b})
        expected = [
            len(live_values),
            np.count_nonzero(abs_diffs),
            live_values.mean(),
            history_values.mean(),
            abs_diffs.mean(),
        ]
        assert metrics == pytest.approx([*expected, ks_distance]), (hub, name)


def test_input_drift_on_random_pairs_with_skewed_hub_and_flight(spark, tiny_slices):
    rng = random.Random(0)
    edge_values = [None, math.nan, -math.inf, -0.0, 1 / 128, 0.007812, 1e-10, 3e17]

    def make_random_inputs() -> dict:
        return {"a": rng.choice(edge_values), "b": round(rng.random(), 2), "same": 1.0}

    history_rows = [
        make_random_inputs() | {"flight_id": n, "daily": float(n % 3)}
        for n in range(100)
    ]
    flight_ids = rng.choices([None, *[7] * 50, *range(100)], k=400)
    live_rows = [
        make_random_inputs() | {"flight_id": n, "airport_iata": rng.choice("AAAB")}
        for n in flight_ids
    ]
    schema = {"flight_id": "bigint"} | dict.fromkeys(make_random_inputs(), "double")
    metadata = ModelMetadata(("a", "text", "b", "same", "daily"), ("text",))
    live_df = make_df(spark, schema | {"airport_iata": "string"}, live_rows)
    history_df = make_df(spark, schema | {"daily": "double"}, history_rows)

    def impute_inputs(rows: list[dict]) -> pd.DataFrame:
        pdf = pd.DataFrame(rows).reindex(columns=metadata.numeric_inputs).astype(float)
        return pdf.where(np.isfinite(pdf), 0)

    matched_rows = [row for row in live_rows if row["flight_id"] is not None]
    aligned_inputs = impute_inputs(matched_rows), impute_inputs(
        [history_rows[row["flight_id"]] for row in matched_rows]
    )
    hubs = [row["airport_iata"] for row in matched_rows]
    assert_drift(
        compute_input_drift(live_df, history_df, metadata),
        *aligned_inputs,
        hubs,
        metadata.numeric_inputs
    )
    assert compute_input_drift(live_df.limit(0), history_df, metadata).isEmpty()


def test_live_input_drift_compares_live_window_with_history(spark, tiny_dir, tmp_path):
    inputs = {name: read_input(tiny_dir, name).to_pylist() for name in INPUT_SCHEMAS}
    board_poll = max(inputs["board_polls"], key=lambda poll: len(poll["payload"] or ""))
    prior_forecasts = [
        poll
        for poll in inputs["forecast_polls"]
        if poll["fetched_at"] <= board_poll["fetched_at"]
    ]
    write_inputs(tmp_path, board_polls=[board_poll], forecast_polls=prior_forecasts)
    entries, live = (
        run_definition_per_window(str(tmp_path), name)
        .to_pandas()
        .set_index("flight_id")
        for name in ("labelled_flights", "numeric_inputs")
    )
    connection = connect_duckdb(tiny_dir)
    join_keys = ["airport_iata", "movement", "number_raw", "sched_utc"]
    latest_ids = (
        run_sql_definition(connection, "labelled_flights")
        .to_pandas()
        .groupby(join_keys)
        .flight_id.max()
    )
    pairs = entries[join_keys].dropna().join(latest_ids, on=join_keys, how="inner")
    history = (
        run_sql_definition(connection, "numeric_inputs")
        .to_pandas()
        .set_index("flight_id")
    )

    # The last poll is intentionally malformed.
    polls = [board_poll, board_poll, board_poll | {"poll_id": -1, "payload": "{"}]
    write_inputs(tmp_path, **inputs | {"board_polls": polls})
    aligned_inputs = live.loc[pairs.index], history.loc[pairs.flight_id]
    drift_df = predictions.live_input_drift(spark, str(tmp_path))
    assert len(pairs) > 20
    assert_drift(
        drift_df,
        *aligned_inputs,
        list(pairs.airport_iata),
        DEPLOYED_METADATA.numeric_inputs
    )
