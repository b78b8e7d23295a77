"""Repair conversation structure with minimum-cost edits, found by branch and bound.

``turn_edits`` defines valid conversations and edit costs, and ``edit_search`` finds the optimal
edits. A conversation that fits in one segment is shuffled once and repaired within its partition.
A longer one is never collected into a single row. It is split into segments, and each is searched
for every pair of entry and goal states. The same search then combines those results, a bounded
number of segments at a time, giving the same edits as one search over the whole conversation.

Turns are ordered by ``turn`` (nulls first), then by ``role`` and ``text``. A null role is unknown, a
null text is blank, and null is a valid ``conv_id``. A repeated row is a duplicate turn. Texts of any
length are compared in full, using their SHA-256 across segments. Cost ties go to the audit string
that sorts first. Other columns are ignored, and an empty table produces no rows.
"""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import batched, groupby, pairwise, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from flightlens.llm.edit_search import Move, Path, Step, find_min_cost_path
from flightlens.llm.partitioning import (
    null_safe_left_join,
    join_lookup,
    with_group_aggregates,
    with_position,
)
from flightlens.llm.text import null_to_empty
from flightlens.llm.turn_edits import (
    CLOSED,
    EMPTY,
    FAULTS,
    LEGAL_PAIRS,
    STATES,
    EditCosts,
    apply_edits,
    cheapest_edits,
    diagnose_turns,
)
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

SEGMENT_TURNS = 64

_TURN_SORT_COLUMNS = ("turn", "role", "text")
_TURN_TYPE = pa.struct(
    [
        ("turn", pa.int64()),
        ("role", pa.binary()),
        ("text", pa.binary()),
        ("edit", pa.string()),
    ]
)
_REPAIRED_SEGMENT_TYPE = pa.struct(
    [("turns", pa.list_(_TURN_TYPE)), ("audit", pa.string()), ("initials", pa.string())]
    + [(name, pa.int64()) for name in ("cost", *FAULTS)]
)
# A segment's minimum-cost transition for each (entry, goal) state pair, sorted by audit string.
_TRANSITIONS_TYPE = pa.list_(
    pa.struct([("entry", pa.int32()), ("goal", pa.int32()), ("cost", pa.int64())])
)
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_SUMMARY_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("conv_id", *_COUNT_COLUMNS)]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = SEGMENT_TURNS
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``, returning one row per segment.

    ``segment`` is the zero-based index among the ``segments`` of a ``conv_id``. A segment covers at
    most ``segment_turns`` input rows, and that limit must be at least two. ``turns`` holds the
    repaired turns, each with its ``turn``, ``role``, ``text`` and ``edit``. ``audit`` has one letter
    per edit (Delete, Insert, Keep, Rerole), and ``cost`` is their total cost. The remaining columns
    describe the input: counts of ``blank``, ``duplicate`` and ``truncated`` turns, the role
    ``initials`` and the turn ``numbers``.
    """
    distribute_library()
    typed_turns = turns.select(
        *(col(name).cast("long") for name in ("conv_id", "turn")),
        *(null_to_empty(name).cast("binary").alias(name) for name in ("role", "text")),
    )
    turn_counts = typed_turns.groupBy(col("conv_id").alias("key")).count()
    long_conversations = materialize(turn_counts.where(col("count") > segment_turns))
    with_counts = join_lookup(
        typed_turns,
        col("conv_id"),
        long_conversations,
        struct(*_TURN_SORT_COLUMNS),
        lit(48),
    )
    single_segment_cols = {"part": lit(0), "parts": lit(1), "repeats": lit(False)}
    segments = _with_default_states(
        _collect_segments(
            with_counts.where(col("count").isNull()).withColumns(single_segment_cols)
        )
    )

    def find_segment_transitions(members: list[dict], is_last: bool) -> list[tuple]:
        diagnoses = diagnose_turns(members)
        goals = [CLOSED] if is_last else range(CLOSED)
        return _find_transitions(
            lambda entry, goal: cheapest_edits(diagnoses, entry, goal, costs), goals
        )

    def repair_segment(members: list[dict], entry: int, goal: int) -> tuple:
        diagnoses = diagnose_turns(members)
        cost, audit = cheapest_edits(diagnoses, entry, goal, costs)
        initials, faults = zip(*diagnoses)
        repaired_turns = list(apply_edits(members, audit, entry))
        return (
            repaired_turns,
            audit,
            "".join(initials),
            cost,
            *map(faults.count, FAULTS),
        )

    if not long_conversations.isEmpty():
        long_segments = materialize(
            _collect_segments(
                _assign_segments(
                    with_counts.where(col("count").isNotNull()), segment_turns
                )
            )
        )
        transitions = _make_row_udf(find_segment_transitions, _TRANSITIONS_TYPE)(
            "members", col("part") == col("parts") - 1
        )
        segments = segments.unionByName(
            _with_optimal_states(long_segments, transitions, segment_turns)
        )

    repaired = segments.withColumn(
        "mended",
        _make_row_udf(repair_segment, _REPAIRED_SEGMENT_TYPE)(
            "members", "entry", "goal"
        ),
    )
    turns_ddl = "array<struct<turn: long, role: string, text: string, edit: string>>"
    return repaired.select(
        "conv_id",
        col("part").cast("long").alias("segment"),
        col("parts").cast("long").alias("segments"),
        col("mended.turns").cast(turns_ddl).alias("turns"),
        *(f"mended.{name}" for name in _REPAIRED_SEGMENT_TYPE.names[1:]),
        array_compact("members.turn").alias("numbers"),
    )


def summarize_repairs(
    segments: DataFrame, expected: DataFrame | None = None
) -> DataFrame:
    """Return one row per conversation with its fault counts, repair ``cost``, ``audit`` and digest.

    ``gaps`` counts missing turn numbers, and ``illegal`` counts adjacent turns with an invalid role
    pair. ``repaired_sha256`` hashes the ``role:text`` lines of the repaired turns. Hashing is
    sequential, so a long conversation streams through a single task, one segment at a time. If
    ``expected`` is given, the result has exactly its ``conv_id`` values, even those with no turns.
    """
    lines = transform(
        "turns", lambda t: concat(lit("\n"), t["role"], lit(":"), t["text"])
    )
    serialized = segments.withColumn("turns", array_join(lines, "").cast("binary"))
    repartitioned = serialized.where("segments > 1").repartition("conv_id")
    sorted_segments = repartitioned.sortWithinPartitions("conv_id", "segment")

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        summaries = (
            _summarize_conversation(*group)
            for group in groupby(rows, lambda row: row["conv_id"])
        )
        for chunk in batched(summaries, 4096):
            yield pa.RecordBatch.from_pylist(list(chunk), _SUMMARY_SCHEMA)

    short_summaries, long_summaries = (
        df.mapInArrow(summarize, from_arrow_schema(_SUMMARY_SCHEMA))
        for df in (serialized.where("segments = 1"), sorted_segments)
    )
    if expected is None:
        return short_summaries.union(long_summaries)
    expected_ids = expected.select(col("conv_id").cast("long")).distinct()
    defaults = {
        name: value
        for name, value in _summarize_conversation(0, iter(())).items()
        if name != "conv_id"
    }
    return null_safe_left_join(
        expected_ids, short_summaries.union(long_summaries), conv_id=col("conv_id")
    ).fillna(defaults)


def _make_row_udf(func: Callable, return_type: pa.DataType) -> Callable[..., Column]:
    @arrow_udf(from_arrow_type(return_type))
    def map_rows(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), return_type
        )

    return map_rows


def _assign_segments(turns: DataFrame, segment_turns: int) -> DataFrame:
    """Add the segment index (``part``), segment count (``parts``) and duplicate flag (``repeats``)."""
    # Identical rows are interchangeable, so salt with the partition ID to spread them across ranges.
    salted = turns.withColumn("split", spark_partition_id())
    indexed = materialize(
        with_position(salted, ["conv_id", *_TURN_SORT_COLUMNS, "split"], lit(True))
    )
    position = col("position")
    dedup_key = struct("conv_id", "role", sha2("text", 256).alias("text"))
    indexed = with_group_aggregates(
        indexed, col("conv_id"), position, opening=(F.min, position)
    )
    return with_group_aggregates(
        indexed, dedup_key, position, first_said=(F.min, position)
    ).withColumns(
        {
            "part": expr(f"(position - opening) div {segment_turns}"),
            "parts": expr(f"(count + {segment_turns - 1}) div {segment_turns}"),
            "repeats": position > col("first_said"),
        }
    )


def _collect_segments(turns: DataFrame) -> DataFrame:
    members = sort_array(collect_list(struct(*_TURN_SORT_COLUMNS, "repeats")))
    return turns.groupBy("conv_id", "part", "parts").agg(members.alias("members"))


def _with_default_states(segments: DataFrame) -> DataFrame:
    return segments.withColumns({"entry": lit(EMPTY), "goal": lit(CLOSED)})


def _with_optimal_states(
    segments: DataFrame, transitions: Column, fan_in: int
) -> DataFrame:
    """Add each segment's ``entry`` and ``goal`` states on its conversation's minimum-cost path.

    Groups of ``fan_in`` consecutive segments are merged recursively until one spans the conversation.
    """
    groups = materialize(
        segments.select(
            "conv_id",
            "parts",
            struct("part", transitions.alias("ways")).alias("member"),
        )
        .groupBy(
            "conv_id",
            expr(f"member.part div {fan_in}").alias("part"),
            expr(f"(parts + {fan_in - 1}) div {fan_in}").alias("parts"),
        )
        .agg(sort_array(collect_list("member"))["ways"].alias("members"))
    )
    resolved = _with_default_states(groups.where("parts = 1"))
    unresolved = groups.where("parts > 1")
    if not unresolved.isEmpty():
        group_transitions = _make_row_udf(_compose_transitions, _TRANSITIONS_TYPE)(
            "members"
        )
        resolved = resolved.unionByName(
            _with_optimal_states(unresolved, group_transitions, fan_in)
        )
    selected = _make_row_udf(_select_transitions, _TRANSITIONS_TYPE)(
        "members", "entry", "goal"
    )
    segment_states = resolved.select(
        "conv_id", "part", posexplode(selected).alias("place", "way")
    ).select(
        "conv_id",
        (col("part") * fan_in + col("place")).alias("part"),
        "way.entry",
        "way.goal",
    )
    return null_safe_left_join(
        segments, segment_states, conv_id=col("conv_id"), part=col("part")
    )


def _find_transitions(search: Callable[[int, int], Path | None], goals) -> list[tuple]:
    paths = {
        endpoints: search(*endpoints) for endpoints in product(range(CLOSED), goals)
    }
    transitions = sorted(
        (path.audit, *endpoints, path.cost) for endpoints, path in paths.items() if path
    )
    return [transition[1:] for transition in transitions]


def _transitions_to_step(transitions: list[dict]) -> Step:
    """Convert transitions to a search step, labelling each by its index to preserve audit order."""
    moves = [
        (t["entry"], Move(chr(i), t["cost"], t["goal"]))
        for i, t in enumerate(transitions)
    ]
    return tuple(
        tuple(move for entry, move in moves if entry == state)
        for state in range(CLOSED)
    )


def _compose_transitions(members: list[list[dict]]) -> list[tuple]:
    steps = [_transitions_to_step(transitions) for transitions in members]
    return _find_transitions(
        lambda entry, goal: find_min_cost_path(steps, entry, goal), STATES
    )


def _select_transitions(members: list[list[dict]], entry: int, goal: int) -> list[dict]:
    path = find_min_cost_path(
        [_transitions_to_step(transitions) for transitions in members], entry, goal
    )
    return [transitions[ord(label)] for transitions, label in zip(members, path.audit)]


def _summarize_conversation(conv_id: int | None, segments: Iterator[dict]) -> dict:
    counts = Counter(dict.fromkeys(_COUNT_COLUMNS, 0))
    audit = []
    digest = hashlib.sha256()
    initials, turn_numbers, has_content = "", [], False
    for segment in segments:
        initials, turn_numbers = (
            initials[-1:] + segment["initials"],
            turn_numbers[-1:] + segment["numbers"],
        )
        counts.update(
            {name: segment[name] for name in ("cost", *FAULTS)},
            illegal=sum(
                prev + curr not in LEGAL_PAIRS for prev, curr in pairwise(initials)
            ),
            gaps=sum(max(curr - prev - 1, 0) for prev, curr in pairwise(turn_numbers)),
        )
        audit.append(segment["audit"])
        digest.update(segment["turns"] if has_content else segment["turns"][1:])
        has_content = has_content or bool(segment["turns"])
    repair_fields = {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}
    return {"conv_id": conv_id, **counts, **repair_fields}
