"""Range-partition flights so that multiple windows and joins share a single shuffle.

Features need windows by aircraft, airline and route, and joins by hub, airline and station. Each
would normally reshuffle the flights, whose rows get wider at every step. ``Periods`` instead
range-partitions them once, in schedule order. Windows then run within a period, and rows of the
much smaller lookup tables are replicated to the periods that need them.

Period size is bounded, so a skewed group, hour or timestamp is spread over several periods. The
boundaries do not affect results. Small inputs are not split and use ordinary windows and joins.

Tables can be stored with one bucket per period, so downstream jobs need not repartition them.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.times import MICROS_PER_HOUR
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import (
    LookupFn,
    first_per_key,
    look_up,
    lookup_copartitioned,
)
from flightlens.operators.labels import FLIGHT_ORDER, LEAD_HOURS
from flightlens.operators.series import MIN_SLICE_ROWS, MIN_SLICE_ROWS_SETTING, Series

PERIOD_COLUMN = "_period"
# Session config for the approximate maximum flights per period, which one task sorts in memory.
PERIOD_ROWS_SETTING = "spark.flightlens.periods.maxRows"

_DEFAULT_PERIOD_ROWS = 125_000
_SAMPLED_PER_PERIOD, _MOST_SAMPLED = 400, 500_000
# Candidate labels to try per bucket, enough for at least one to hash into every bucket.
_CANDIDATES_PER_BUCKET = 50
_LOWEST, _HIGHEST = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class Periods:
    """Range partition boundaries for flights in schedule order.

    ``cuts`` holds the (scheduled time, flight ID) lower bound of each period after the first.
    ``first`` and ``last`` are the minimum and maximum scheduled times. Times are in microseconds,
    and unscheduled flights sort last. Stored periods have bucket ``labels``, which replace the
    period index in the ``PERIOD_COLUMN`` of partitioned rows.
    """

    cuts: tuple[tuple[int, int], ...]
    first: int
    last: int
    labels: tuple[int, ...] = ()

    @classmethod
    def of(cls, flights: DataFrame, max_rows: int | None = None) -> Periods:
        """Compute period boundaries from labelled flights.

        The input is counted and sampled, so it should be stored, cached or cheap to recompute.
        """
        spark = flights.sparkSession
        bound_exprs = (
            f"coalesce(unix_micros({agg}(sched_utc)), 0)" for agg in ("min", "max")
        )
        row_count, first, last = flights.selectExpr("count(*)", *bound_exprs).first()
        max_rows = max_rows or int(
            spark.conf.get(PERIOD_ROWS_SETTING, str(_DEFAULT_PERIOD_ROWS))
        )
        min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS)))
        cores = spark.sparkContext.defaultParallelism
        num_periods = min(
            cores * math.ceil(row_count / max_rows / cores),
            row_count // min(min_rows, max_rows),
        )
        if num_periods < 2:
            return cls((), first, last)
        sample_fraction = (
            min(num_periods * _SAMPLED_PER_PERIOD, _MOST_SAMPLED, row_count) / row_count
        )
        sort_keys_df = flights.selectExpr(*_place("sched_utc")).sample(
            fraction=sample_fraction, seed=0
        )
        sample = sorted(map(tuple, sort_keys_df.collect()))
        boundaries = {
            sample[len(sample) * i // num_periods] for i in range(1, num_periods)
        }
        return cls(tuple(sorted(boundaries)), first, last)

    @classmethod
    def from_json(cls, json_str: str) -> Periods:
        fields = json.loads(json_str)
        boundaries = tuple(map(tuple, fields["cuts"]))
        return cls(boundaries, fields["first"], fields["last"], tuple(fields["labels"]))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def for_storage(self, spark: SparkSession) -> Periods | None:
        """Return a copy with labels that Spark hashes to one bucket per period.

        Return None if there are too few or too many periods for bucketing.
        """
        num_buckets = len(self.cuts) + 1
        if (
            not 1
            < num_buckets
            <= int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        ):
            return None
        candidates_df = spark.range(num_buckets * _CANDIDATES_PER_BUCKET).selectExpr(
            "int(id) AS label"
        )
        labels_df = aggregate_by(
            candidates_df,
            [f"pmod(hash(label), {num_buckets}) AS bucket"],
            label="min(label)",
        )
        return replace(
            self, labels=tuple(label for _, label in sorted(labels_df.collect()))
        )

    def numbered(
        self, flights: DataFrame, schedule_expr: str = "sched_utc"
    ) -> DataFrame:
        """Add each flight's zero-based period index as ``PERIOD_COLUMN``."""
        return with_columns(
            flights, **{PERIOD_COLUMN: self._period_at(*_place(schedule_expr))}
        )

    def deal(self, flights: DataFrame, schedule_expr: str = "sched_utc") -> DataFrame:
        """Repartition flights into one partition per period.

        Callers should drop ``PERIOD_COLUMN`` after their last window or join.
        """
        if self.labels and PERIOD_COLUMN in flights.columns:
            return flights
        return (
            self._placed(self.numbered(flights, schedule_expr))
            if self.cuts
            else flights
        )

    def series(self, dealt: DataFrame, keys: Sequence[str]) -> Series:
        """Return a ``Series`` of partitioned flights, grouped by key and period in schedule order."""
        return Series(
            dealt, (*keys, PERIOD_COLUMN) if self.cuts else tuple(keys), FLIGHT_ORDER
        )

    def look_up(
        self,
        dealt: DataFrame,
        lookup_df: DataFrame,
        /,
        *key_cols: str,
        **key_exprs: str,
    ) -> DataFrame:
        """Left-join a lookup table whose ``PERIOD_COLUMN`` gives each row's target period."""
        if not self.cuts:
            return look_up(dealt, lookup_df.drop(PERIOD_COLUMN), *key_cols, **key_exprs)
        return lookup_copartitioned(
            PERIOD_COLUMN, dealt, self._placed(lookup_df), *key_cols, **key_exprs
        )

    def by_schedule(
        self, start_expr: str, hours: int = 1, lead_hours: int = 0
    ) -> LookupFn:
        """Return a lookup function for a table whose rows each cover ``hours`` of scheduled time.

        A row's interval begins ``lead_hours`` after ``start_expr``. Rows with a null start apply to
        unscheduled flights.
        """
        start_offset = lead_hours * MICROS_PER_HOUR
        end_offset = (lead_hours + hours) * MICROS_PER_HOUR - 1
        earliest, latest = (
            f"timestamp_micros({t}L)"
            for t in (self.first - end_offset, self.last - start_offset)
        )
        period_bounds = (
            self._period_at(
                f"coalesce(unix_micros({start_expr}) + {offset}L, {_HIGHEST}L)",
                f"{tie_breaker}L",
            )
            for offset, tie_breaker in ((start_offset, _LOWEST), (end_offset, _HIGHEST))
        )
        target_periods = (
            f"explode(sequence({', '.join(period_bounds)})) AS {PERIOD_COLUMN}"
        )

        def join(
            dealt: DataFrame, lookup_df: DataFrame, /, *key_cols: str, **key_exprs: str
        ) -> DataFrame:
            in_range_df = lookup_df.filter(
                f"{start_expr} IS NULL OR {start_expr} BETWEEN {earliest} AND {latest}"
            )
            replicated_df = (
                in_range_df.selectExpr("*", target_periods)
                if self.cuts
                else in_range_df
            )
            return self.look_up(dealt, replicated_df, *key_cols, **key_exprs)

        return join

    def by_prediction_hour(self) -> LookupFn:
        """Return a lookup function for a table whose key includes ``ref_hour_utc``."""
        return self.by_schedule("ref_hour_utc", 1, LEAD_HOURS)

    def by_prediction_day(self) -> LookupFn:
        """Return a lookup function for a table whose key includes ``ref_date``."""
        return self.by_schedule(
            "timestamp_seconds(unix_date(ref_date) * 86400L)", 24, LEAD_HOURS
        )

    def by_need(self, flights: DataFrame) -> LookupFn:
        """Return a generic lookup function that replicates each row to the periods with its key.

        ``flights`` holds the same flights as the partitioned input, labelled and cheap to scan.
        """

        def join(
            dealt: DataFrame, lookup_df: DataFrame, /, *key_cols: str, **key_exprs: str
        ) -> DataFrame:
            period_keys_df = select_columns(
                self.numbered(flights), PERIOD_COLUMN, *key_cols, **key_exprs
            ).distinct()
            joined_df = look_up(
                period_keys_df,
                with_columns(lookup_df, _found="TRUE"),
                *key_cols,
                *key_exprs,
            )
            return self.look_up(
                dealt, joined_df.filter("_found").drop("_found"), *key_cols, **key_exprs
            )

        return join if self.cuts else look_up

    def one_per_key(
        self,
        dealt: DataFrame,
        flights: DataFrame,
        keys: Sequence[str],
        last: bool = False,
    ) -> DataFrame:
        """Deduplicate by key, keeping the first or last flight in load order.

        ``keys`` must include ``sched_utc``, so only keys scheduled exactly on a boundary can span
        periods. Those are resolved using ``flights``, the same rows in a form that is cheap to scan.
        """
        direction = "DESC" if last else "ASC"
        if not self.cuts:
            return first_per_key(dealt, keys, f"flight_id {direction}")
        boundary_times = ", ".join(f"{time}L" for time, _ in self.cuts)
        boundary_df = self.numbered(
            flights.filter(f"{_place('sched_utc')[0]} IN ({boundary_times})")
        )
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {PERIOD_COLUMN} {direction})"
        ranked_df = with_columns(
            boundary_df.select(*keys, PERIOD_COLUMN).distinct(),
            _beaten=f"{rank_expr} > 1",
        )
        df = self.look_up(dealt, ranked_df.filter("_beaten"), *keys).filter(
            "_beaten IS NULL"
        )
        return first_per_key(
            df.drop("_beaten"), [*keys, PERIOD_COLUMN], f"flight_id {direction}"
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        if not self.labels:
            return df.repartitionById(len(self.cuts) + 1, df[PERIOD_COLUMN])
        label_expr = (
            f"from_json('{json.dumps(self.labels)}', 'array<int>')[{PERIOD_COLUMN}]"
        )
        return with_columns(df, **{PERIOD_COLUMN: label_expr}).repartition(
            len(self.labels), PERIOD_COLUMN
        )

    def _period_at(self, time: str, tie_breaker: str) -> str:
        """Return SQL that finds a sort key's period index by binary search over the boundaries."""
        if not self.cuts:
            return "0"
        boundaries_json = json.dumps(
            [dict(zip(("time", "tie"), boundary)) for boundary in self.cuts]
        )
        boundaries = f"from_json('{boundaries_json}', 'array<struct<time: bigint, tie: bigint>>')"
        strides = (
            str(2**power) for power in reversed(range(len(self.cuts).bit_length()))
        )
        return f"""transform(array(struct({time} AS time, {tie_breaker} AS tie)), _place -> aggregate(
            array({", ".join(strides)}), 0,
            (_n, _stride) -> IF(get({boundaries}, _n + _stride - 1) <= _place, _n + _stride, _n)))[0]"""


def _place(schedule_expr: str) -> tuple[str, str]:
    return (
        f"coalesce(unix_micros({schedule_expr}), {_HIGHEST}L)",
        f"coalesce(flight_id, {_LOWEST}L)",
    )
