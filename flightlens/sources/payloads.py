"""Shared feed helpers for deduplicating polls and parsing possibly truncated or mistyped JSON."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame

from flightlens.functions.text import quoted
from flightlens.operators.keyed import (
    LATEST_POLL_ORDER,
    first_per_key,
    split_by_keys,
    top_n_per_key,
    semi_join,
)
from flightlens.sources.scratch import materialize

# Number of recent polls per hub to check for a usable response before falling back to older ones.
_MAX_CANDIDATE_POLLS = 3
_STRICT_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
                 'columnNameOfCorruptRecord', 'flawed')"""
# Keys of the JSON envelope around a payload, randomized so that a payload cannot spoof them.
_OPENING, _CLOSING = (uuid.uuid4().hex for _ in range(2))


def deduplicate_polls(polls: DataFrame) -> DataFrame:
    """Deduplicate polls by ``poll_id``. Rows with the same ID are assumed to be identical.

    Duplicate IDs are found first from that column alone, so only their payloads are shuffled.
    A small scan is shuffled by ``repartition_small_scan`` anyway, so it is deduplicated directly.
    """
    if (repartitioned := repartition_small_scan(polls, "poll_id")) is not polls:
        return repartitioned.dropDuplicates(["poll_id"])
    # Materializing the IDs gives Spark size statistics, so it can broadcast them if small enough.
    duplicate_ids = materialize(
        polls.groupBy("poll_id").count().filter("count > 1").drop("count")
    )
    duplicate_polls, unique_polls = split_by_keys(polls, duplicate_ids, "poll_id")
    return unique_polls.unionByName(duplicate_polls.dropDuplicates(["poll_id"]))


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if there are fewer partitions than cores; otherwise return ``df``.

    Payloads compress so well that a single small file can take minutes to parse.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, key) if df.rdd.getNumPartitions() < num_cores else df
    )


def get_latest_poll_per_hub(polls: DataFrame) -> DataFrame:
    """Return each hub's latest poll by ``fetched_at``, breaking ties by highest ``poll_id``."""
    return first_per_key(polls, ["airport_iata"], LATEST_POLL_ORDER)


def get_latest_usable_polls(
    polls: DataFrame, filter_usable: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each hub's latest poll that passes ``filter_usable``, regardless of age.

    Polls are ranked without their payloads and only the most recent few are parsed. Older polls
    are parsed only for hubs with no usable recent poll.
    """
    poll_metadata = polls.select("airport_iata", "poll_id", "fetched_at")
    recent_polls = materialize(
        top_n_per_key(
            poll_metadata,
            ["airport_iata"],
            LATEST_POLL_ORDER,
            _MAX_CANDIDATE_POLLS,
            "age",
        )
    )

    def select_latest_usable(candidates: DataFrame) -> DataFrame:
        return get_latest_poll_per_hub(filter_usable(candidates).select(*polls.columns))

    latest_usable = materialize(
        select_latest_usable(semi_join(polls, recent_polls, "poll_id"))
    )
    unmatched_hubs = recent_polls.filter(f"age = {_MAX_CANDIDATE_POLLS}").join(
        latest_usable, "airport_iata", "left_anti"
    )
    if unmatched_hubs.isEmpty():
        return latest_usable
    return latest_usable.unionByName(
        select_latest_usable(semi_join(polls, unmatched_hubs, "airport_iata"))
    )


def json_starts_with(payload: str, bracket: str) -> str:
    """Return a SQL predicate for whether JSON starts as an object (``{``) or an array (``[``)."""
    return rf"{payload} RLIKE r'\A[ \t\r\n]*+\{bracket}'"


def with_parsed_json(
    df: DataFrame, document_type: str, payload: str = "payload"
) -> DataFrame:
    """Add a ``well_formed`` flag and the parsed ``document``, which is null for invalid JSON.

    ``from_json`` ignores anything after the first value, so the payload is wrapped as the first
    entry of a two-entry map. Only a single complete value yields exactly those entries, so one pass
    both parses and validates it. Only payloads flagged as corrupt are parsed again, so that a type
    mismatch nulls the affected field rather than the whole response.
    """
    envelope = (
        f"""'{{"sealed":{{"{_OPENING}":' || {payload} || ',"{_CLOSING}":null}}}}'"""
    )
    envelope_schema = quoted(f"sealed map<string, {document_type}>, flawed string")
    # Parse inside a generator so the optimizer does not duplicate from_json in downstream filters.
    parsed = df.selectExpr(
        "*",
        f"inline(array(from_json({envelope}, {envelope_schema}, {_STRICT_JSON_OPTIONS})))",
    )
    is_complete = f"map_keys(sealed) = array('{_OPENING}', '{_CLOSING}')"
    # Trailing content that is valid in an object is invalid in an array and vice versa: check both.
    fallback_envelope = f"""'{{"document":' || {payload} || ',"closed":true}}'"""
    is_valid_syntax = f"""IF(json_array_length('[' || {payload} || ']') = 1,
        from_json({fallback_envelope}, 'closed boolean', {_STRICT_JSON_OPTIONS}).closed, FALSE)"""
    is_well_formed = (
        f"coalesce(IF(flawed IS NULL, {is_complete}, {is_valid_syntax}), FALSE)"
    )
    partial_document = f"from_json({fallback_envelope}, {quoted(f'document {document_type}')}, {_STRICT_JSON_OPTIONS}).document"
    document = f"IF(well_formed, IF(flawed IS NULL, map_values(sealed)[0], {partial_document}), NULL)"
    validated = parsed.selectExpr(
        "*", f"explode(array({is_well_formed})) AS well_formed"
    )
    return validated.selectExpr(
        "* EXCEPT (sealed, flawed)", f"explode(array({document})) AS document"
    )


def size_or_zero(array_expr: str) -> str:
    """Return SQL for the size of an array, or 0 if the array is null."""
    return f"coalesce(array_size({array_expr}), 0)"
