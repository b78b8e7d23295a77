"""Skew-resistant group aggregates, lookup joins and global row numbering."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from flightlens.sources.scratch import materialize

MIN_SALT_BUCKETS = 32
# Maximum estimated size of a broadcast lookup table. Does not affect results.
BROADCAST_BYTES_KEY = "spark.flightlens.llm.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20


def shuffle_partition_count(df: DataFrame) -> int:
    """Return the number of shuffle partitions. Pass it explicitly when rows are small but
    expensive to process, so that adaptive query execution does not coalesce partitions by size.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets per hot key, enough to cover all shuffle partitions."""
    return max(MIN_SALT_BUCKETS, shuffle_partition_count(df))


def broadcast_limit(df: DataFrame) -> int:
    """Return the session's broadcast size limit for operators, in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_group_aggregates(
    df: DataFrame,
    key: Column,
    salt_by: Column,
    **aggregates: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add per-group aggregates to each row, like a window, without moving a group to one task.

    Each aggregate is ``(function, column)``, where the function can merge its own partial results:
    ``min``, ``max`` or ``sum``. Groups are salted on ``salt_by``, which should vary within a group,
    and only one partial aggregate per salt bucket enters the final aggregation.
    """
    salt = _salt(df, salt_by)
    partial_aggs = df.groupBy(key.alias("key"), salt.alias("salt")).agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregates.items()
        )
    )
    key_window = Window.partitionBy("key")
    final_aggs = {
        name: agg_func(name).over(key_window)
        for name, (agg_func, _) in aggregates.items()
    }
    return null_safe_left_join(
        df, partial_aggs.withColumns(final_aggs), key=key, salt=salt
    )


def join_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, salt_by: Column, row_bytes: Column
) -> DataFrame:
    """Null-safe left join to a lookup table that is unique on its ``key`` column.

    The lookup table is broadcast if the sum of its ``row_bytes`` is within the broadcast limit.
    Otherwise the join is salted on ``salt_by``, and each lookup row is replicated to the salt
    buckets that occur for its key. ``lookup_df`` is read twice, so it should be materialized or
    cheap to compute.
    """
    if (lookup_df.agg(F.sum(row_bytes)).first()[0] or 0) <= broadcast_limit(df):
        return null_safe_left_join(df, broadcast(lookup_df), key=key)
    salt = _salt(df, salt_by)
    salted_keys = df.select(key.alias("key"), salt.alias("salt")).distinct()
    return null_safe_left_join(
        df,
        null_safe_left_join(salted_keys, lookup_df, key=col("key")),
        key=key,
        salt=salt,
    )


def null_safe_left_join(left: DataFrame, right: DataFrame, **keys: Column) -> DataFrame:
    """Left-join on ``keys``, which maps column names in ``right`` to expressions over ``left``.

    Null keys match. Non-key columns of ``right`` replace columns of the same name in ``left``.
    """
    value_columns = [name for name in right.columns if name not in keys]
    left_keys = {name: unique_column_name(left, f"our_{name}") for name in keys}
    right_keys = {name: unique_column_name(left, f"their_{name}") for name in keys}
    keyed = left.withColumns({left_keys[name]: key for name, key in keys.items()}).drop(
        *value_columns
    )
    conditions = [
        col(left_keys[name]).eqNullSafe(col(right_keys[name])) for name in keys
    ]
    joined = keyed.join(right.withColumnsRenamed(right_keys), conditions, "left")
    return joined.drop(*left_keys.values(), *right_keys.values())


def with_position(
    df: DataFrame, order_by: list[Column | str], increment: Column
) -> DataFrame:
    """Add ``position``, the exclusive running sum of ``increment`` in the given total order.

    The rows are range-partitioned and materialized to pin the sampled range boundaries. Each
    partition then computes a local running sum and adds one offset, the total of all preceding
    partitions.
    """
    partition_col = unique_column_name(df, "part")
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn(partition_col, spark_partition_id())
    )
    weight = increment.cast("long")
    sizes = partitioned.groupBy(col(partition_col).alias("key")).agg(
        F.sum(weight).alias("size")
    )
    offset = F.sum("size").over(Window.orderBy("key")) - col("size")
    offsets = broadcast(sizes.select("key", offset.alias("position")))
    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = col("position") + F.sum(weight).over(running_window) - weight
    return (
        null_safe_left_join(partitioned, offsets, key=col(partition_col))
        .withColumn("position", position)
        .drop(partition_col)
    )


def split_into_blocks(
    df: DataFrame, order_by: list[Column | str], row_bytes: Column, block_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return the rows, materialized with a unique ``position`` and a ``block``, and the block ids.

    A block is a contiguous range of sorted rows, smaller than ``block_bytes`` without its last row.
    """
    positioned = with_position(df, order_by, row_bytes)
    blocks_df = materialize(
        positioned.withColumn("block", expr(f"position div {block_bytes}"))
    )
    return blocks_df, sorted(
        block for (block,) in blocks_df.select("block").distinct().collect()
    )


def _salt(df: DataFrame, salt_by: Column) -> Column:
    return pmod(xxhash64(salt_by), lit(salt_bucket_count(df))).cast("int")
