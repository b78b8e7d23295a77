"""Test that each query with a SQL definition returns the same results as that definition."""

import pytest

from flightlens.queries.catalog import QUERIES
from flightlens.queries.definitions import list_definitions
from tests.building import settings
from tests.comparing import assert_matches_definition

QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if name in list_definitions()]

# Together, these cover every operator that splits skewed groups into slices or pre-aggregates them.
ORDER_DEPENDENT_QUERIES = [
    "full_features",
    "knowable_route_history",
    "live_route_history",
    "clock_congestion",
    "status_worklist",
    "nearest_flight_status",
    "dedup_flights",
    "flight_board",
    "delay_propagation",
    "rotation_cascade",
    "reactionary_chains",
    "downstream_departures",
    "knock_on_closure",
    "evaluate_models",
]


@pytest.mark.parametrize(
    "name",
    [
        "flatten_board",
        "flatten_forecast",
        "flatten_status",
        "load_raw_observations",
        "attribute_cause",
    ],
)
def test_matches_sql_definition_with_ansi_mode_disabled(spark, odd_dir, name):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        assert_matches_definition(QUERIES[name](spark, odd_dir), odd_dir, name)
