"""Tests for table storage and scratch space."""

from collections import defaultdict
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from flightlens.concurrency import run_concurrently
from flightlens.operators.columns import with_columns, observe_metrics
from flightlens.operators.keyed import upsert
from flightlens.sources import retention
from flightlens.sources.retention import bounded_storage
from flightlens.sources.scratch import materialize, create_scratch_folder, scratch_scope
from flightlens.sources.tables import Table, joint_run
from tests.building import make_df, values

TABLE_SCHEMA = {"day": "date", "value": "int"}
UPSERT_BY_DAY = partial(upsert, keys=["day"])


def make_march_df(spark, values_by_day: dict[int, int]):
    return make_df(
        spark,
        TABLE_SCHEMA,
        [{"day": date(2026, 3, d), "value": v} for d, v in values_by_day.items()],
    )


@pytest.fixture(
    params=[(), ("day",), ("day", ["day"])], ids=["whole", "by day", "keyed"]
)
def table(spark, tmp_path, request) -> Table:
    return Table(spark, str(tmp_path / "a table"), TABLE_SCHEMA, *request.param)


def test_replace_append_and_merge(spark, table):
    assert not table.exists() and values(table.read(), "value") == []
    assert table.append(make_march_df(spark, {1: 1, 30: 0})) == 2
    assert table.replace(make_march_df(spark, {1: 2})) == 1
    table.append(make_march_df(spark, {2: 3, 20: 4}))
    table.merge(make_march_df(spark, {2: 5}), UPSERT_BY_DAY)
    assert values(table.read(), "value") == [2, 5, 4]


def test_empty_write_is_noop_unless_allow_empty(spark, table):
    table.replace(make_march_df(spark, {1: 1}))
    assert table.replace(make_march_df(spark, {})) == 0
    table.merge(make_march_df(spark, {}), UPSERT_BY_DAY)
    assert values(table.read(), "value") == [1]
    table.replace(make_march_df(spark, {}), allow_empty=True)
    assert values(table.read(), "value") == []


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_march_df(spark, {1: 1, 20: 2}))
    snapshot_df = table.read()
    failing_df = with_columns(
        snapshot_df, value="IF(value = 2, raise_error('stopped'), 9)"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.merge(failing_df, UPSERT_BY_DAY)
    assert values(table.read(), "value") == [1, 2]
    table.merge(make_march_df(spark, {1: 3}), UPSERT_BY_DAY)
    assert (values(snapshot_df, "value"), values(table.read(), "value")) == (
        [1, 2],
        [3, 2],
    )


def test_merge_rewrites_only_affected_partitions(spark, tmp_path):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA, "day")
    table.replace(make_march_df(spark, {9: 1, 10: 2, 11: 3}))
    original_files = set(table.read().inputFiles())
    assert table.merge(make_march_df(spark, {10: 4}), UPSERT_BY_DAY) == 1
    assert len(original_files & set(table.read().inputFiles())) == 2
    assert table.superseded() == []
    table.merge(make_march_df(spark, {10: 5}), UPSERT_BY_DAY)
    assert [Path(folder).name for folder in table.superseded()] == [
        "00000002-update-batch"
    ]


def test_rows_with_unmatched_keys_bypass_merge_function(spark, tmp_path):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA, "day", ["day", "value"])
    table.replace(make_march_df(spark, {1: 1}).union(make_march_df(spark, {1: 2})))
    captured_dfs = []
    table.merge(
        make_march_df(spark, {1: 2}),
        lambda stored_df, batch_df: captured_dfs.append(stored_df) or batch_df,
    )
    assert values(captured_dfs[0], "value") == [2]
    assert values(table.read(), "value", by=["value"]) == [1, 2]


def test_read_prunes_day_partitions_and_preserves_null_days(spark, tmp_path):
    table = Table(spark, str(tmp_path), day="day")
    null_day_df = make_df(spark, TABLE_SCHEMA, [{"value": 0}])
    table.replace(make_march_df(spark, {1: 1, 2: 2}).union(null_day_df))
    assert values(table.read(), "value") == [0, 1, 2]
    assert values(table.read(table.days_of(null_day_df)), "value") == [0]
    assert values(table.read([date(2026, 3, 3)]), "value") == []
    (file,) = table.read([date(2026, 3, 2)]).inputFiles()
    assert "_day=2026-03-02" in file


def test_reading_missing_table_without_schema_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_scratch_folders_are_unique_and_share_a_parent(spark):
    first, second = (Path(create_scratch_folder(spark)) for _ in range(2))
    assert first != second and first.parent == second.parent


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_retention_bounds_storage_without_breaking_open_readers(spark, tmp_path):
    tables = [
        Table(spark, f"{tmp_path}/{n}", TABLE_SCHEMA, day)
        for n, day in enumerate((None, "day"))
    ]
    path_counts = []
    for table in tables:
        table.replace(make_march_df(spark, {1: -1, 2: -1}))
    for batch_id in range(20):
        snapshot_dfs = [table.read() for table in tables]
        with bounded_storage(spark):
            batch_df = make_march_df(spark, {2: batch_id})
            run_concurrently(
                spark,
                *(partial(table.merge, batch_df, UPSERT_BY_DAY) for table in tables),
            )
        assert values(snapshot_dfs[batch_id % 2], "value") == [-1, batch_id - 1]
        path_counts.append(sum(1 for _ in tmp_path.rglob("*")))
    assert len(set(path_counts[2:])) == 1
    assert [values(table.read(), "value") for table in tables] == [[-1, 19]] * 2
    assert [path.name for path in tmp_path.glob("1/00000001-*/_day=*")] == [
        "_day=2026-03-01"
    ]


def test_versions_from_other_processes_are_listed_but_not_deleted(
    spark, tmp_path, monkeypatch
):
    table = Table(spark, str(tmp_path), TABLE_SCHEMA)
    table.replace(make_march_df(spark, {1: 1}))
    monkeypatch.setattr(retention, "_made", defaultdict(dict))
    for batch_id in range(3):
        with bounded_storage(spark):
            table.replace(make_march_df(spark, {1: batch_id}))
    assert sorted(int(path.name[:8]) for path in tmp_path.iterdir()) == [1, 3, 4]
    assert f"{tmp_path}/00000001-replace-batch" in table.superseded()


def test_scratch_scope_cleans_up_only_its_own_data_even_on_failure(spark):
    def exists_on_disk(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    unscoped_df = materialize(spark.range(1))
    with scratch_scope():
        outer_df = materialize(spark.range(1))
        with pytest.raises(OSError), scratch_scope():
            (inner_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
            raise OSError
        assert exists_on_disk(outer_df) and not exists_on_disk(inner_df)
    assert exists_on_disk(unscoped_df) and not exists_on_disk(outer_df)


def test_multi_table_writes_commit_atomically(spark, tmp_path):
    def append_to_tables(value: int, run: str) -> None:
        for name in "ab":
            Table(spark, f"{tmp_path}/{name}", TABLE_SCHEMA, run=run).append(
                make_march_df(spark, {value: value})
            )

    def read_committed_values() -> list:
        return [
            values(Table(spark, f"{tmp_path}/{name}", TABLE_SCHEMA).read(), "value")
            for name in "ab"
        ]

    with pytest.raises(OSError), joint_run(spark, str(tmp_path)) as run:
        append_to_tables(1, run)
        raise OSError
    with joint_run(spark, str(tmp_path)) as run:
        append_to_tables(2, run)
        assert read_committed_values() == [[], []]
    assert read_committed_values() == [[2], [2]]


def test_write_collects_observed_metrics_in_single_job(spark, tmp_path):
    context = spark.sparkContext
    table = Table(spark, str(tmp_path))
    df, get_metrics = observe_metrics(spark.range(10), odd="count_if(id % 2 = 1)")
    context.setJobGroup(str(tmp_path), "one write")
    try:
        assert (table.replace(df), get_metrics()) == (10, {"odd": 5})
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(context.statusTracker().getJobIdsForGroup(str(tmp_path))) == 1

    empty_df, get_metrics = observe_metrics(
        spark.range(10).filter("id * id = 2"), rows="count(*)", top="max(id)"
    )
    assert empty_df.distinct().collect() == [] and get_metrics() == {
        "rows": 0,
        "top": None,
    }


def test_partition_discovery_tasks_are_capped_at_default_parallelism(spark, tmp_path):
    context = spark.sparkContext
    table = Table(spark, str(tmp_path), TABLE_SCHEMA, "day")
    num_days = context.defaultParallelism + 40
    tracker = context.statusTracker()
    table.replace(
        spark.range(num_days).selectExpr("date_from_unix_date(int(id)) AS day")
    )
    context.setJobGroup(str(tmp_path), "one read")
    try:
        df = table.read()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert df.count() == num_days
    (job_id,) = tracker.getJobIdsForGroup(str(tmp_path))
    (stage_id,) = tracker.getJobInfo(job_id).stageIds
    assert tracker.getStageInfo(stage_id).numTasks == context.defaultParallelism


def test_index_overhead_is_low_for_small_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), indexed="number")
    table.replace(spark.range(0, 200, 1, 1).selectExpr("'XX ' || id AS number"))
    (file,) = tmp_path.rglob("*.parquet")
    assert file.stat().st_size < 8000
    assert values(table.read(wanted=["XX 7", "YY 7"]), "number") == ["XX 7"]
