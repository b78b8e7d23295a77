"""Tests for trained models: out-of-time accuracy, data leakage and exact explanations."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest

from flightlens.functions.times import timestamp_literal
from flightlens.models.inputs import TRAINING_METADATA, ModelMetadata
from flightlens.models.training import TrainedModels, compute_split_times
from flightlens.operators.scenarios import scenario_sweep
from flightlens.plans.analysis import Analysis
from tests.building import utc_time, make_df, values
from tests.comparing import connect_duckdb, run_sql_definition


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    is_positive = labels == 1
    return (scores.rank()[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("flight_id").sort_index()


@pytest.fixture(scope="module")
def known(small_dir) -> pd.DataFrame:
    """Return labelled flights in schedule order; ``later`` flags those after the train/test split."""
    flights = (
        run_sql_definition(connect_duckdb(small_dir), "flight_labels")
        .to_pandas()
        .set_index("flight_id")
    )
    flights = flights[flights.y_delay_min.notna()].sort_values("sched_utc")
    split_time = flights.sched_utc.iloc[math.ceil(Fraction(4, 5) * len(flights)) - 1]
    return flights.assign(later=flights.sched_utc > split_time)


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return Analysis(spark, small_dir).training_features


def test_split_times_are_exact_quantiles(spark):
    times = [utc_time("10:00")] * 3 + [utc_time("11:00"), utc_time("2026-03-07 09:00")]
    flights_df = make_df(
        spark, {"sched_utc": "timestamp"}, [{"sched_utc": time} for time in times]
    )
    assert (
        compute_split_times(flights_df, [Fraction(k, 5) for k in range(1, 6)]) == times
    )


def test_categorical_feature_with_unique_values_gets_zero_coefficient(spark):
    training_df = spark.range(4000, numPartitions=2).selectExpr(
        "'HUB' AS airport_iata",
        "timestamp_seconds(60 * id) AS sched_utc",
        "string(id) AS own",
        "string(id % 4) AS telling",
        "int(pmod(hash(id), 5) <= id % 4) AS y_bin15",
        "0 AS y_bin30",
        "0D AS y_delay_min",
    )
    metadata = ModelMetadata(("own", "telling"), ("own", "telling"))
    unique_coef, predictive_coef = (
        TrainedModels.fit(training_df, ["bin15"], metadata=metadata)
        .models["bin15"]
        .coefficients
    )
    assert unique_coef == 0 and predictive_coef > 2
