"""Tests that large history tables are shuffled once, while rows are narrow, and without skew."""

import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from flightlens.models import drift, training
from flightlens.models.inputs import TRAINING_METADATA
from flightlens.operators import keyed
from flightlens.operators.features import base_features, full_features
from flightlens.operators.keyed import replace_rows
from flightlens.operators.periods import PERIOD_ROWS_SETTING, Periods
from flightlens.operators.sightings import with_stored_prediction
from flightlens.operators.snapshots import build_flight_snapshots
from flightlens.plans.analysis import Analysis
from flightlens.queries.catalog import QUERIES
from flightlens.sources.scratch import materialize
from flightlens.sources.tables import Table
from tests.building import settings, values
from tests.comparing import (
    assert_matches_definition,
    assert_tables_equal,
    connect_duckdb,
    run_sql_definition,
)

RUN_COLUMNS = "last_updated_utc, first_seen, last_seen"


@pytest.fixture
def as_if_long(spark, tiny_slices):
    """Simulate large inputs by partitioning tiny tables into periods and disabling auto-broadcast."""
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        PERIOD_ROWS_SETTING: "400",
    }
    with settings(spark, large_table_conf):
        yield


@pytest.fixture
def shuffles(as_if_long, monkeypatch) -> list[set[str]]:
    """Record the columns of each shuffle planned for a Parquet write during the test."""
    recorded_shuffles = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **options):
        recorded_shuffles.extend(get_shuffle_columns(writer._df))
        original_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return recorded_shuffles


@pytest.fixture
def all_shuffles(shuffles, monkeypatch) -> list[set[str]]:
    """Extend ``shuffles`` to also record the shuffles of bucketed writes."""
    original_save = DataFrameWriter.saveAsTable

    def save_spy(writer, *args, **options):
        shuffles.extend(get_shuffle_columns(writer._df))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    return shuffles


def get_shuffle_columns(df) -> list[set[str]]:
    """Return the output columns of each shuffle in the DataFrame's physical plan."""
    plan = df._jdf.queryExecution().executedPlan()
    shuffle_columns = []
    nodes = [plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            shuffle_columns.append(
                set(re.findall(r"(\w+)#", node.output().mkString(",")))
            )
        nodes += map(node.children().apply, range(node.children().size()))
    return shuffle_columns


def count_shuffles_with_columns(shuffles: list[set[str]], *columns: str) -> int:
    return sum(shuffle.issuperset(columns) for shuffle in shuffles)


def test_skewed_timestamp_is_split_across_periods_and_joins_to_its_hour(
    spark, as_if_long
):
    seconds_expr = "CASE id % 4 WHEN 0 THEN id * 60 WHEN 1 THEN NULL ELSE 7200 END"
    flights_df = spark.range(4000).selectExpr(
        "id AS flight_id",
        f"timestamp_seconds({seconds_expr}) AS sched_utc",
        f"timestamp_seconds(({seconds_expr}) DIV 3600 * 3600) AS hour_utc",
    )
    hours_df = spark.range(-1, 100).selectExpr(
        "timestamp_seconds(nullif(id, -1) * 3600) AS hour_utc", "id AS hour_no"
    )
    periods = Periods.of(flights_df)
    joined_df = periods.by_schedule("hour_utc")(
        periods.deal(flights_df), hours_df, "hour_utc"
    )
    assert count_shuffles_with_columns(get_shuffle_columns(joined_df), "flight_id") == 1
    assert values(joined_df, "hour_no") == [
        (n // 60, -1, 2, 2)[n % 4] for n in range(4000)
    ]
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(values(partition_counts_df, "count")) <= 400


def test_grouped_rows_are_bucketed_without_shuffle(
    spark, tmp_path, as_if_long, monkeypatch
):
    write_shuffles = []
    original_save = DataFrameWriter.saveAsTable

    def save_spy(writer, *args, **options):
        write_shuffles.append(get_shuffle_columns(writer._df))
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", save_spy)
    day_expr = "make_date(2026, 3, int(id DIV 100) + 1) AS day"
    table = Table(spark, str(tmp_path), day="day", bucket_key=["id"], buckets=4)
    table.replace(
        spark.range(0, 300, 1, 2).selectExpr("id", day_expr, "-id AS value"),
        grouped=True,
    )
    joined_df = table.joiner()(spark.range(300), table.read(), "id")
    assert (
        write_shuffles == [[]]
        and count_shuffles_with_columns(get_shuffle_columns(joined_df), "value") == 0
    )
    assert values(joined_df, "value") == [-n for n in range(300)]


def test_each_feature_pass_shuffles_flights_once(spark, odd_dir, shuffles):
    analysis = Analysis(spark, odd_dir)
    base_df = materialize(base_features(analysis.flights, analysis.flight_weather))
    df = full_features(base_df, analysis.daily)
    assert (
        count_shuffles_with_columns(shuffles, "flight_id")
        == count_shuffles_with_columns(get_shuffle_columns(df), "flight_id")
        == 1
    )
    expected = run_sql_definition(connect_duckdb(odd_dir), "feature_table")
    assert_tables_equal(df.toArrow(), expected.select(df.columns))


def test_feature_table_is_built_and_written_with_one_shuffle(spark, odd_dir, shuffles):
    df = QUERIES["full_features"](spark, odd_dir)
    assert (
        count_shuffles_with_columns(shuffles + get_shuffle_columns(df), "flight_id")
        == 1
    )
    assert_matches_definition(df, odd_dir, "full_features")


def test_training_vectors_per_partition_are_bounded(spark, tiny_dir, monkeypatch):
    partition_sizes = []
    original_cached = training.cached

    def cached_spy(vectors_df):
        partition_counts_df = (
            vectors_df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes.extend(values(partition_counts_df, "count"))
        return original_cached(vectors_df)

    monkeypatch.setattr(training, "cached", cached_spy)
    labelled_df = Analysis(spark, tiny_dir).training_features.filter(
        "y_delay_min IS NOT NULL"
    )
    with settings(spark, {training.ROWS_PER_TASK_SETTING: "200"}):
        training.TrainedModels.fit(labelled_df.coalesce(1), ["reg2_delay_ge5"])
    assert (
        sum(partition_sizes) == labelled_df.count() > 1000
        and max(partition_sizes) < 260
    )


def test_flight_board_join_and_deduplication_share_a_shuffle(spark, odd_dir, shuffles):
    df = QUERIES["flight_board"](spark, odd_dir)
    assert (
        count_shuffles_with_columns(shuffles + get_shuffle_columns(df), "flight_id")
        == 3
    )
    assert_matches_definition(df, odd_dir, "flight_board")


def test_model_inputs_shuffle_flights_once(spark, odd_dir, shuffles):
    df = QUERIES["model_inputs"](spark, odd_dir)
    assert (
        count_shuffles_with_columns(shuffles + get_shuffle_columns(df), "flight_id")
        == 1
    )
    assert_matches_definition(df, odd_dir, "model_inputs")


def test_base_features_are_written_with_one_shuffle(spark, odd_dir, shuffles):
    df = QUERIES["base_features"](spark, odd_dir)
    assert (
        count_shuffles_with_columns(shuffles + get_shuffle_columns(df), "flight_id")
        == 1
    )
    assert_matches_definition(df, odd_dir, "base_features")


def test_scenario_sweep_shuffles_once_each_for_features_and_status(
    spark, odd_dir, shuffles
):
    df = QUERIES["scenario_sweep"](spark, odd_dir)
    assert (
        count_shuffles_with_columns(shuffles + get_shuffle_columns(df), "flight_id")
        == 2
    )


def make_ten_day_df(spark, step: int, value: int, id_type: str = "bigint"):
    """Return every ``step``-th of 1,000 ids, with id 0 set to null and one partition per day."""
    return spark.range(0, 1000, step, 10).selectExpr(
        f"{id_type}(nullif(id, 0)) AS id",
        "make_date(2026, 3, int(id DIV 100) + 1) AS day",
        f"{value} AS value",
    )


def test_merge_does_not_fragment_unchanged_rows_into_small_files(
    spark, tmp_path, as_if_long
):
    table = Table(spark, str(tmp_path), day="day", key=["id"])
    table.replace(make_ten_day_df(spark, 1, 0), grouped=True)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert table.merge(make_ten_day_df(spark, 50, 1), replace_rows) == 1000
    assert len(table.read().inputFiles()) <= 2 * 10
    assert sum(values(table.read(), "value")) == 20


def test_merge_is_correct_when_key_prefilter_is_saturated(
    spark, tmp_path, as_if_long, monkeypatch
):
    monkeypatch.setattr(keyed, "_SIEVE_POWER", 1)
    table = Table(spark, str(tmp_path), day="day", key=["id"])
    table.replace(make_ten_day_df(spark, 1, 0))
    table.merge(make_ten_day_df(spark, 10, 1, "int"), replace_rows)
    stored_df = table.read().selectExpr("coalesce(id, 0) AS id", "value")
    assert values(stored_df, "value") == [int(n % 10 == 0) for n in range(1000)]


def test_table_preserves_period_partitioning_until_next_write(
    spark, tmp_path, as_if_long
):
    flights_df = spark.range(2000).selectExpr(
        "id AS flight_id", "timestamp_seconds(id) AS sched_utc"
    )
    periods = Periods.of(flights_df).for_storage(spark)
    Table(spark, str(tmp_path)).replace(periods.deal(flights_df), periods=periods)
    table = Table(spark, str(tmp_path))
    conf_key = "spark.sql.requireAllClusterKeysForCoPartition"
    with table.dealt() as (df, stored_periods):
        negated_df = periods.numbered(flights_df).selectExpr(
            "* EXCEPT (sched_utc)", "-flight_id AS n"
        )
        joined_df = stored_periods.look_up(df, negated_df, "flight_id")
        assert (
            stored_periods == periods
            and count_shuffles_with_columns(get_shuffle_columns(joined_df), "sched_utc")
            == 0
        )
        assert values(joined_df, "n") == [-n for n in range(2000)]
    assert (
        spark.conf.get(conf_key) == "true"
        and table.read().columns == flights_df.columns
    )
    table.append(flights_df.limit(1))
    with table.dealt() as (df, stored_periods):
        assert (stored_periods, df.columns, df.count()) == (
            None,
            flights_df.columns,
            2001,
        )


def test_model_deployment_does_not_shuffle_stored_features(
    spark, odd_dir, all_shuffles
):
    df = QUERIES["deploy_model_set"](spark, odd_dir)
    assert count_shuffles_with_columns(all_shuffles, "flight_id", "call_sign") == 1
    old_df = df.selectExpr(
        "flight_id", "old_minutes_ui AS minutes_ui", "old_ml_cause AS ml_cause"
    )
    expected = run_sql_definition(connect_duckdb(odd_dir), "batch_predictions")
    assert_tables_equal(old_df.toArrow(), expected.select(old_df.columns))


@pytest.mark.parametrize(
    ("last", "kept"), [(False, range(6)), (True, range(2994, 3000))]
)
def test_deduplicates_keys_spanning_multiple_periods(spark, as_if_long, last, kept):
    flights_df = spark.range(3000).selectExpr(
        "id AS flight_id",
        "id % 2 AS number",
        "timestamp_seconds(nullif(id % 3, 0)) AS sched_utc",
    )
    periods = Periods.of(flights_df)
    df = periods.one_per_key(
        periods.deal(flights_df), flights_df, ["number", "sched_utc"], last
    )
    assert count_shuffles_with_columns(
        get_shuffle_columns(df), "flight_id"
    ) == 1 and values(df, "flight_id") == list(kept)


def test_drift_shuffles_history_of_matched_flights_only(spark, tiny_dir, monkeypatch):
    history_df = Analysis(spark, tiny_dir).training_features
    lookup_dfs = []

    def look_up_spy(df, lookup_df, *keys):
        lookup_dfs.append(lookup_df)
        return keyed.look_up(df, lookup_df, *keys)

    monkeypatch.setattr(drift, "look_up", look_up_spy)
    live_df = history_df.filter("flight_id % 10 = 0")
    drift_df = drift.compute_input_drift(live_df, history_df)
    assert lookup_dfs[0].count() == live_df.count() > 0
    assert set(values(drift_df, "n_differ")) == {0}


def test_stored_predictions_are_prefiltered_with_broadcast_semi_join(spark, as_if_long):
    predictions_df = spark.range(1000).selectExpr(
        "id AS flight_id",
        "string(nullif(id DIV 2, 0)) AS number_raw",
        "timestamp_seconds(id DIV 2) AS sched_utc",
        "id AS minutes_ui",
    )
    flights_df = materialize(
        predictions_df.filter("flight_id IN (0, 10, 500)").drop("minutes_ui")
    )
    df = with_stored_prediction(flights_df, predictions_df, flights_df)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"(\w+Join) .*LeftSemi", plan) == ["BroadcastHashJoin"]
    assert values(df, "minutes_ui") == [None, 11, 501]


def test_snapshots_are_resolved_and_written_without_shuffle_after_scoring(
    spark, odd_dir, shuffles
):
    df = QUERIES["delay_snapshot"](spark, odd_dir).drop("last_updated_utc")
    assert (
        count_shuffles_with_columns(shuffles, "flight_id") == 1
        and count_shuffles_with_columns(shuffles, "ml_cause") == 0
    )
    expected = run_sql_definition(connect_duckdb(odd_dir), "delay_snapshot")
    assert_tables_equal(df.toArrow(), expected.select(df.columns))


@pytest.fixture
def vectors_per_task(spark, as_if_long, monkeypatch):
    """Record the number of vectors in each training partition, with a target size of 200."""
    partition_sizes = []
    original_cached = training.cached

    def cached_spy(vectors_df):
        task_vectors_df = vectors_df.selectExpr(
            "spark_partition_id() AS task", "hash(_vector) AS vector"
        )
        partition_sizes.extend(
            Counter(task for task, _ in task_vectors_df.collect()).values()
        )
        return original_cached(vectors_df)

    monkeypatch.setattr(training, "cached", cached_spy)
    with settings(spark, {training.ROWS_PER_TASK_SETTING: "200"}):
        yield partition_sizes


def test_explain_model_set_reads_zstd_compressed_features(spark, tiny_dir, shuffles):
    df = QUERIES["explain_model_set"](spark, tiny_dir)
    feature_files = [file for file in df.inputFiles() if "/features/" in file]
    assert feature_files and all(
        file.endswith(".zstd.parquet") for file in feature_files
    )
    assert (
        count_shuffles_with_columns(shuffles + get_shuffle_columns(df), "flight_id")
        == 1
    )
