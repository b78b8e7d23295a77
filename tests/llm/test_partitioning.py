"""Test group aggregates, lookup joins and row numbering on skewed data."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from flightlens.llm.partitioning import (
    join_lookup,
    with_group_aggregates,
    with_position,
)
from tests.building import settings, values
from tests.llm.corpus import NO_BROADCAST_CONF

NO_COALESCE_CONF = NO_BROADCAST_CONF | {
    "spark.sql.adaptive.coalescePartitions.enabled": "false"
}


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which half the rows have a null key and the rest have unique keys."""
    return spark.range(4000).selectExpr(
        "id", "IF(id % 2 = 0, NULL, id) AS key", "'mine' AS salt"
    )


def largest_partition_share(df) -> float:
    partition_counts = (
        df.select(spark_partition_id(), "*").toArrow().column(0).value_counts()
    )
    return max(partition_counts.field("counts").to_pylist()) / 4000


def test_group_aggregates_spread_hot_key_across_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        aggregated = with_group_aggregates(
            skewed, col("key"), col("id"), n=(F.sum, lit(1))
        )
        assert values(aggregated, "n", "salt")[:3] == [
            (2000, "mine"),
            (1, "mine"),
            (2000, "mine"),
        ]
        assert largest_partition_share(aggregated) < 0.25


def test_lookup_join_result_is_same_with_and_without_broadcast(spark, skewed):
    lookup_df = spark.sql("VALUES (NULL, 'hot'), (3L, 'three') AS t(key, value)")

    def run_join():
        return join_lookup(skewed, col("key"), lookup_df, col("id"), lit(8))

    assert values(run_join(), "value")[:4] == ["hot", None, "hot", "three"]
    with settings(spark, NO_COALESCE_CONF):
        assert values(run_join(), "value")[:4] == ["hot", None, "hot", "three"]
        assert largest_partition_share(run_join()) < 0.25


def test_positions_are_contiguous_across_range_partitions(spark, skewed):
    with settings(spark, NO_COALESCE_CONF):
        numbered = with_position(skewed, [desc("id")], col("key").isNull())
        assert values(numbered, "position") == [(3999 - n) // 2 for n in range(4000)]
