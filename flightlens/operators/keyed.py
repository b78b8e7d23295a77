"""Skew-tolerant joins, deduplication and merges by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from flightlens.operators.columns import conform_to_schema, with_columns, aggregate_by

LookupFn = Callable[..., DataFrame]

LATEST_POLL_ORDER = "fetched_at DESC, poll_id DESC"
_MAX_PUSHDOWN_LIMIT = 1000
# Log2 of the Bloom filter's maximum size in 64-bit words. Ten million keys give 6% false positives.
_SIEVE_POWER = 20


def look_up(
    rows: DataFrame, table: DataFrame, /, *key_cols: str, **key_exprs: str
) -> DataFrame:
    """Left-join a lookup table that has at most one row per key, preserving the row count.

    ``key_cols`` are join keys present on both sides. ``key_exprs`` maps additional key columns of
    ``table`` to expressions over ``rows``. The join is null-safe, so filter null keys out of
    ``table`` if they should not match.

    Lookup tables are usually aggregated by their key just before the join. With plain equality,
    Spark would reuse that partitioning, and adaptive query execution could neither measure the
    table nor split skewed partitions. Null-safe equality forces a separate exchange, so the table
    is broadcast if it turns out to be small, and skewed partitions are split otherwise.
    """
    return _join(rows, table, {name: name for name in key_cols} | key_exprs, "left")


def look_up_in_buckets(
    bucket_key: Sequence[str],
    rows: DataFrame,
    table: DataFrame,
    /,
    *key_cols: str,
    **key_exprs: str,
) -> DataFrame:
    """Run ``look_up`` against a table bucketed by a subset of the join keys, without shuffling it.

    Identically bucketed ``rows`` are not shuffled either. Buckets cannot be split, so ``rows`` must
    not be skewed on ``bucket_key``. Nulls never match in that key; the other keys are null-safe.
    """

    def build_condition(name: str, left: str, right: str) -> str:
        if name in bucket_key:
            return f"({left}) = {right}"
        # Another equality would trigger a shuffle; a range predicate is applied to the joined rows.
        return f"(array({left}) <= array({right}) AND array({left}) >= array({right}))"

    return _join(
        rows,
        table,
        {name: name for name in key_cols} | key_exprs,
        "left",
        build_condition,
    )


def lookup_copartitioned(
    partition_col: str,
    rows: DataFrame,
    table: DataFrame,
    /,
    *key_cols: str,
    **key_exprs: str,
) -> DataFrame:
    """Run ``look_up`` on inputs co-partitioned on ``partition_col`` by ``repartitionById``.

    Neither side is shuffled again, so any number of these joins can be chained.
    """

    def build_condition(name: str, left: str, right: str) -> str:
        return f"({left}) {'=' if name == partition_col else '<=>'} {right}"

    keys = (
        {name: name for name in key_cols} | key_exprs | {partition_col: partition_col}
    )
    return _join(rows, table, keys, "left", build_condition)


def semi_join(rows: DataFrame, wanted: DataFrame, /, *keys: str) -> DataFrame:
    """Return rows whose key has no nulls and appears in ``wanted``. Either side may be skewed."""
    distinct_keys_df = wanted.select(*keys).dropna().distinct()
    return _join(rows, distinct_keys_df, {name: name for name in keys}, "left_semi")


def split_by_keys(
    rows: DataFrame, wanted: DataFrame, /, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (matched, unmatched) by a null-safe key comparison with ``wanted``."""
    join_keys = {name: name for name in keys}
    return tuple(
        _join(rows, wanted.select(*keys), join_keys, how)
        for how in ("left_semi", "left_anti")
    )


def split_by_bloom_filter(
    rows: DataFrame, wanted: DataFrame, /, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key may be in ``wanted`` and those whose key definitely is not.

    ``rows`` is not shuffled: the keys are broadcast as a Bloom filter of bounded size. The false
    positive rate grows with the number of keys, so follow this with an exact join.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    dtypes = dict(rows.dtypes)
    word_index = f"shiftrightunsigned({key_hash}, {64 - _SIEVE_POWER})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    typed_keys_df = conform_to_schema(wanted, {name: dtypes[name] for name in keys})
    bloom_filter_df = broadcast(
        aggregate_by(
            typed_keys_df, [f"{word_index} AS _word"], _bits=f"bit_or({bit_mask})"
        )
    )
    might_contain = F.expr(f"{word_index} = _word AND (({bit_mask}) & ~_bits) = 0")
    return tuple(
        rows.join(bloom_filter_df, might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, count: int, rank_col: str
) -> DataFrame:
    """Return the first ``count`` rows per key by a SQL sort order, numbered in ``rank_col``.

    Spark pushes limits of up to 1,000 into each map task before the shuffle (a partial window
    group limit), so a hot key shuffles at most ``count`` rows per task. Larger limits are applied
    per task with an additional window.
    """

    def limit_per_group(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        row_number = (
            f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order})"
        )
        return df.selectExpr("*", f"{row_number} AS {rank_col}").filter(
            f"{rank_col} <= {count}"
        )

    if count > _MAX_PUSHDOWN_LIMIT:
        tagged_df = with_columns(rows, _task="spark_partition_id()")
        rows = limit_per_group(tagged_df, [*keys, "_task"]).drop("_task", rank_col)
    return limit_per_group(rows, keys)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the entire first row by a SQL sort order."""
    return top_n_per_key(rows, keys, order, 1, "_rank").drop("_rank")


def union_with_batch(stored_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Union stored and incoming rows, flagging the latter with ``_incoming``."""
    return with_columns(stored_df, _incoming="FALSE").unionByName(
        with_columns(batch, _incoming="TRUE")
    )


def merge_versions(
    versions_df: DataFrame,
    keys: Sequence[str],
    insert_only_cols: Sequence[str],
    first_by: str,
    last_by: str,
) -> DataFrame:
    """Return one row per key: ``insert_only_cols`` from its first version, the rest from its last.

    Nulls are treated as ordinary values: they are preserved and can overwrite non-null values.
    """
    columns = [name for name in versions_df.columns if name != "_incoming"]
    update_cols = [name for name in columns if name not in (*keys, *insert_only_cols)]
    merged_df = aggregate_by(
        versions_df,
        keys,
        _first=f"min_by(struct({', '.join(insert_only_cols)}), {first_by})",
        _last=f"max_by(struct({', '.join(update_cols)}), {last_by})",
    )
    prefix_by_col = dict.fromkeys(insert_only_cols, "_first.") | dict.fromkeys(
        update_cols, "_last."
    )
    return merged_df.selectExpr(
        *(prefix_by_col.get(name, "") + name for name in columns)
    )


def upsert(
    stored_df: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    insert_only_cols: Sequence[str] = (),
) -> DataFrame:
    """Upsert a batch, never updating ``insert_only_cols``. Both inputs must be unique by key."""
    if insert_only_cols:
        return merge_versions(
            union_with_batch(stored_df, batch),
            keys,
            insert_only_cols,
            "_incoming",
            "_incoming",
        )
    return first_per_key(
        union_with_batch(stored_df, batch), keys, "_incoming DESC"
    ).drop("_incoming")


def replace_rows(stored_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the batch as the merge result. For keyed tables, which pass in only matching rows."""
    return batch


def get_latest_poll_rows(rows: DataFrame, order: str = LATEST_POLL_ORDER) -> DataFrame:
    """Return all flattened rows of each hub's latest poll. Older polls are pruned map-side."""
    rank_expr = f"rank() OVER (PARTITION BY airport_iata ORDER BY {order}) AS _rank"
    return (
        rows.selectExpr("*", rank_expr).filter("_rank = 1").drop("_rank", "_incoming")
    )


def replace_hubs(stored_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Overwrite all stored rows of each hub that appears in the batch."""
    return get_latest_poll_rows(union_with_batch(stored_df, batch), "_incoming DESC")


def keep_newer_polls(stored_df: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge tables with one poll per hub, keeping the newer poll and preferring the batch on ties."""
    return get_latest_poll_rows(
        union_with_batch(stored_df, batch), f"{LATEST_POLL_ORDER}, _incoming DESC"
    )


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: dict[str, str],
    how: str,
    build_condition: Callable[
        [str, str, str], str
    ] = lambda name, left, right: f"({left}) <=> {right}",
) -> DataFrame:
    key_aliases = {name: f"_key_{name}" for name in keys}
    condition = " AND ".join(
        build_condition(name, expr, key_aliases[name]) for name, expr in keys.items()
    )
    joined_df = rows.join(table.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined_df.drop(*key_aliases.values())
