"""Tests for incremental rescoring, which must match a full rescore while recomputing only changed days."""

import pytest
from flightlens.queries import predictions
from tests.building import flight
from tests.comparing import assert_matches_definition


def trees(weight: float) -> list[dict]:
    """Build one decision stump per model, splitting on route mean delay above ten minutes."""
    split = {"split_features": ["route_mean_delay_past"], "split_borders": [10.0]}
    return [
        {
            "tree_id": tree_id,
            "model_name": name,
            **split,
            "leaf_values": [-weight, weight],
        }
        for tree_id, name in enumerate(("bin15", "bin30", "reg2_delay_ge5"))
    ]


def test_incremental_predictions_match_batch_with_late_arriving_day(spark, odd_dir):
    actual_df = predictions.incremental_predictions(spark, odd_dir)
    assert_matches_definition(actual_df, odd_dir, "batch_predictions")
