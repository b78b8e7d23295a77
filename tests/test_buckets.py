"""Test that bucketed tables hold the same rows as unbucketed ones and are not shuffled in joins."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from flightlens.operators.keyed import replace_rows
from flightlens.operators.status import with_live_status
from flightlens.plans.warehouse import Warehouse
from flightlens.queries import reports
from flightlens.schemas import FLIGHT_STATUS_SCHEMA, PREDICTIONS_SCHEMA
from flightlens.sources.tables import Table
from tests.building import utc_time, make_df, settings, values
from tests.comparing import assert_matches_definition

FEATURES_SCHEMA = {
    "flight_id": "bigint",
    "number_raw": "string",
    "sched_utc": "timestamp",
    "y_delay_min": "double",
}
FLIGHT_ROWS = [
    {"flight_id": 1, "number_raw": "X1 1", "sched_utc": utc_time("12:00")},
    {"flight_id": 2, "number_raw": "X1 1", "sched_utc": utc_time("2026-03-06 12:00")},
    {"flight_id": 3},
    {"flight_id": 4, "number_raw": "X1 4", "sched_utc": utc_time("13:00")},
    {"flight_id": 5, "sched_utc": utc_time("14:00")},
    {"flight_id": 6, "number_raw": "X1 6", "sched_utc": utc_time("15:00")},
]
# At prediction time, IDs 4 and 5 belonged to other flights and ID 6 did not exist.
PREDICTION_ROWS = [
    *FLIGHT_ROWS[:3],
    FLIGHT_ROWS[3] | {"sched_utc": utc_time("13:05")},
    FLIGHT_ROWS[4] | {"number_raw": ""},
]
EXPECTED_MINUTES = [10, 20, 30, None, None, None]


@pytest.fixture
def no_broadcast(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return get_executed_plan(df).count("Exchange hashpartitioning")


def write_test_tables(warehouse: Warehouse) -> None:
    prediction_rows = [
        row | {"minutes_ui": 10 * row["flight_id"]} for row in PREDICTION_ROWS
    ]
    warehouse.features.replace(make_df(warehouse.spark, FEATURES_SCHEMA, FLIGHT_ROWS))
    warehouse.predictions.replace(
        make_df(warehouse.spark, PREDICTIONS_SCHEMA, prediction_rows)
    )


def make_range_df(spark, start: int, stop: int, value: int = 0):
    day_expr = "IF(id % 3 = 0, NULL, make_date(2026, 3, int(id % 3))) AS day"
    return spark.range(start, stop).selectExpr("id", day_expr, f"{value} AS value")


def test_merge_and_append_preserve_bucketing(spark, tmp_path, no_broadcast):
    def open_table(buckets: int | None = None) -> Table:
        path = str(tmp_path / "it's a table")
        return Table(
            spark, path, day="day", key=["id"], bucket_key=["id"], buckets=buckets
        )

    assert open_table(4).merge(make_range_df(spark, 0, 100), replace_rows) == 100
    open_table().append(make_range_df(spark, 100, 200))
    open_table(7).merge(make_range_df(spark, 150, 300, value=1), replace_rows)
    open_table().merge(make_range_df(spark, 1, 2, value=2), replace_rows)
    assert (
        open_table().bucket_count() == 4
        and len(open_table().read().inputFiles()) == 3 * 4
    )
    joined_df = open_table().joiner()(spark.range(301), open_table().read(), "id")
    assert count_shuffles(joined_df) == 1
    assert values(joined_df, "value") == [0, 2] + [0] * 148 + [1] * 150 + [None]
    assert values(open_table().read([date(2026, 3, 2)]), "id") == list(range(2, 300, 3))
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_writes_one_file_per_bucket_above_advisory_partition_size(spark, tmp_path):
    table = Table(spark, str(tmp_path), day="day", bucket_key=["id"], buckets=4)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"}):
        assert table.replace(make_range_df(spark, 0, 2000).repartition(6)) == 2000
    assert len(table.read().inputFiles()) == 3 * 4


def test_read_raises_on_missing_partition(spark, tmp_path):
    table = Table(spark, str(tmp_path), day="day", bucket_key=["id"], buckets=2)
    table.replace(make_range_df(spark, 0, 9))
    (commit_marker,) = tmp_path.glob("*/_COMMITTED")
    next_version_dir = Path(tmp_path, "00000002-update.2-batch")
    next_version_dir.mkdir()
    (next_version_dir / commit_marker.name).write_text(
        commit_marker.read_text().replace("=2026-03-02", "=2026-03-09")
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        table.read()


def test_bucketing_requires_key_and_positive_bucket_count(spark, tmp_path):
    for key, buckets in (((), 4), (["id"], -1)):
        with pytest.raises(ValueError, match="buckets need"):
            Table(spark, str(tmp_path), bucket_key=key, buckets=buckets)


def test_stored_flight_board_uses_three_bucketed_scans(spark, odd_dir):
    board_df = reports.stored_flight_board(spark, odd_dir)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            len(
                re.findall(
                    "SelectedBucketsCount: 8 out of 8", get_executed_plan(board_df)
                )
            )
            == 3
        )
        assert_matches_definition(board_df, odd_dir, "flight_board")
