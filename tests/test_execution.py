"""Test physical plan properties that affect performance on a cluster."""

import io
import re
from contextlib import redirect_stdout

import pyarrow.compute as pc
import pytest

from flightlens.operators import congestion
from flightlens.operators.keyed import first_per_key, look_up, top_n_per_key
from flightlens.operators.status import with_live_status
from flightlens.plans.analysis import Analysis
from flightlens.plans.ingest import store_flights
from flightlens.queries.catalog import QUERIES
from flightlens.sources.board import flatten_board, live_board
from flightlens.sources.extracts import json_records
from flightlens.sources.observations import flatten_observations
from flightlens.sources.tables import Table
from tests.building import settings, values
from tests.comparing import assert_matches_definition, connect_duckdb

# Simulate large data: disable automatic broadcast joins and lower the skew threshold to a few KB.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}
FULL_PLAN_CONF = {
    "spark.sql.maxMetadataStringLength": "5000",
    "spark.sql.debug.maxToStringFields": "500",
}


def get_explain_output(df) -> str:
    with settings(df.sparkSession, FULL_PLAN_CONF), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "flight_board",
        "hourly_delay_trend",
        "scenario_sweep",
        "downstream_departures",
        "nearest_flight_status",
    ],
)
def test_plan_avoids_cross_joins_python_udfs_and_single_partitions(
    spark, tiny_dir, name
):
    plan = get_explain_output(QUERIES[name](spark, tiny_dir))
    assert not re.findall("CartesianProduct|NestedLoop|Python|SinglePartition", plan)


def test_lookup_on_skewed_key_uses_skew_join(spark):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id, 1)) AS key"
    )
    lookup_df = first_per_key(
        spark.range(50_000).selectExpr("id DIV 2 AS key", "id AS v"), ["key"], "v"
    )
    with settings(spark, LARGE_DATA_CONF):
        joined_df = look_up(skewed_df, lookup_df, "key")
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in get_explain_output(joined_df)


def test_all_flight_joins_support_skew_optimization(spark, odd_dir):
    with settings(spark, LARGE_DATA_CONF):
        analysis = Analysis(spark, odd_dir)
        flights_df = with_live_status(analysis.features, analysis.status)
        flights_df.toArrow()
        final_plan = get_explain_output(flights_df).partition("Initial Plan")[0]
    # The joins above the first Window are status, other-airport weather, and hourly hub and airline counts.
    plan_above_window = final_plan.partition("Window")[0]
    assert (
        re.findall(r"SortMergeJoin\S*", plan_above_window)
        == ["SortMergeJoin(skew=true)"] * 4
    )


@pytest.mark.parametrize(
    "name", ["recent_flights", "current_weather", "reactionary_chains"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_explain_output(QUERIES[name](spark, tiny_dir)),
    )


def test_large_top_n_limit_is_applied_per_task_first(spark):
    df = spark.range(0, 9000, 1, 4).selectExpr("id", "0 AS hub")
    top_df = top_n_per_key(df, ["hub"], "id DESC", 1500, "place")
    assert "_task" in get_explain_output(top_df) and values(top_df, "id") == list(
        range(7500, 9000)
    )


def test_status_payloads_are_parsed_before_any_shuffle(spark, small_dir):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "256"}):
        plan = get_explain_output(QUERIES["status_tallies"](spark, small_dir))
    assert "Exchange" not in plan[plan.index("from_json") :]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_explain_output(QUERIES["score_models"](spark, tiny_dir))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "wind_speed_10m" in read_schemas
    assert not re.findall("aircraft_model|call_sign|snow_depth", read_schemas)
    pushed_filters = re.findall(
        r"PushedFilters: \[.*",
        get_explain_output(QUERIES["open_flights_in_window"](spark, tiny_dir)),
    )
    assert any("LessThanOrEqual(dep_sched_utc" in line for line in pushed_filters)
    assert any("LessThanOrEqual(fetched_at" in line for line in pushed_filters)


def test_route_window_reuses_airline_shuffle(spark, tiny_dir):
    plan = get_explain_output(Analysis(spark, tiny_dir).features)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*movement", plan)) == 1


def test_feature_build_counts_all_traffic_in_one_pass(spark, tiny_dir, monkeypatch):
    plans = []
    original_materialize = congestion.materialize
    monkeypatch.setattr(
        congestion,
        "materialize",
        lambda df: plans.append(get_explain_output(df)) or original_materialize(df),
    )
    with settings(spark, LARGE_DATA_CONF):
        plans.append(get_explain_output(Analysis(spark, tiny_dir).features))
    counts_plan, features_plan = plans
    assert (
        counts_plan.count("flights.parquet")
        == features_plan.count("flights.parquet")
        == 1
    )
    assert counts_plan.count("Exchange") == 2 and "count(" not in features_plan


@pytest.mark.parametrize(
    ("parse", "table", "passes"),
    [
        (json_records, "flight_extracts", 1),
        (flatten_observations, "observation_polls", 1),
        (live_board, "board_polls", 1),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir, parse, table, passes):
    plan = get_explain_output(parse(Analysis(spark, tiny_dir).inputs.read(table)))
    assert plan.count("from_json(StructField(sealed") == passes


def test_large_feed_shuffles_only_duplicate_payloads(spark, odd_dir):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        entries_df = flatten_board(Analysis(spark, odd_dir).inputs.read("board_polls"))
        unique_plan, duplicates_plan = get_explain_output(entries_df).split(
            "Exchange hashpartitioning"
        )
        assert re.search("BroadcastHashJoin .*LeftAnti", unique_plan)
        assert (
            re.search("BroadcastHashJoin .*LeftSemi", duplicates_plan)
            and "LeftAnti" not in duplicates_plan
        )
        assert_matches_definition(entries_df, odd_dir, "flatten_board")


def count_scanned_rows(df) -> int:
    """Return the number of rows the file scan outputs, before Spark's post-scan filter."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        projected_df = df.select("number_raw")
        projected_df.collect()
    scan = projected_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
