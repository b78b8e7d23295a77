"""Skew-aware window functions (running totals and lags) over ordered groups.

A window sends each group to a single task, and adaptive query execution cannot split it. A hot key
such as a hub carrier, a placeholder tail or one entry loaded millions of times would stall the
stage. A ``Series`` detects hot groups by sampling and range-partitions each into slices along its
sort order. The window then runs per slice, and a table with one row per slice supplies the
carry-over from earlier slices.

Slice boundaries only affect how work is distributed. Results are exact for any boundaries, and
when no group is hot the plan is an ordinary window.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    from_json,
    get,
    lit,
    to_json,
    when,
)

from flightlens.functions.times import JSON_TIMESTAMP_OPTIONS
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import look_up, top_n_per_key

# Session config keys: the maximum number of slices per table, and the minimum rows per slice.
MAX_SLICES_SETTING = "spark.flightlens.series.maxSlices"
MIN_SLICE_ROWS_SETTING = "spark.flightlens.series.minSliceRows"
MIN_SLICE_ROWS = 15_000

_SLICES_PER_PARTITION = 4
_DEFAULT_MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 50


@dataclass(frozen=True)
class Series:
    """Totally ordered groups of rows, with the slice boundaries (``cuts``) of the hot groups.

    ``keys`` are column names, and null is treated as a regular key value. ``order`` holds SQL
    expressions that sort ascending with nulls first and together must be unique within a group.

    ``source`` is counted, sampled and read again for its hot groups, so it should be materialized,
    cached or cheap to recompute. The methods expect the same rows, optionally with added columns.
    """

    source: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    hot_groups: tuple[int, ...] = ()
    cuts: tuple[str, ...] = ()

    @classmethod
    def over(
        cls, source: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Series:
        """Build a series for a single grouping."""
        return cls.several(source, [keys], order)[0]

    @classmethod
    def several(
        cls, source: DataFrame, groupings: Sequence[Sequence[str]], order: Sequence[str]
    ) -> list[Series]:
        """Build one series per grouping of the same rows, all from a single sample."""
        series_list = []
        for keys, boundaries_by_group in zip(
            groupings, _sample_slice_boundaries(source, groupings, order)
        ):
            hot_groups = sorted(
                group
                for group, boundaries in boundaries_by_group.items()
                if len(boundaries) > 1
            )
            boundaries = tuple(
                boundary
                for group in hot_groups
                for boundary in boundaries_by_group[group]
            )
            series_list.append(
                cls(source, tuple(keys), tuple(order), tuple(hot_groups), boundaries)
            )
        return series_list

    def running_totals(self, rows: DataFrame, /, **value_exprs: str) -> DataFrame:
        """Add the sum of each expression over all earlier rows of the group; 0 if there are none."""
        if not self.cuts:
            return with_columns(
                rows, **_running_total_exprs(value_exprs, self.keys, self.order)
            )
        slice_keys = (*self.keys, "_slice")
        offset_columns = {name: f"_opening_{name}" for name in value_exprs}
        slice_sums = aggregate_by(
            self._hot_rows(),
            slice_keys,
            **{
                offset_columns[name]: f"sum({value_exprs[name]})"
                for name in value_exprs
            },
        )
        slice_offsets = with_columns(
            slice_sums,
            **_running_total_exprs(
                {name: name for name in offset_columns.values()}, self.keys, ["_slice"]
            ),
        )
        partial_totals = with_columns(
            self._sliced(rows),
            **_running_total_exprs(value_exprs, slice_keys, self.order),
        )
        total_exprs = {
            name: f"{name} + coalesce({offset_columns[name]}, 0)"
            for name in value_exprs
        }
        return with_columns(
            self._opened(partial_totals, slice_offsets), **total_exprs
        ).drop(*offset_columns.values())

    def preceding(
        self, rows: DataFrame, value_expr: str, name: str, count: int = 1
    ) -> DataFrame:
        """Add the last ``count`` non-null values among the earlier rows of the group.

        The new column is an array, nearest value first, padded with nulls.
        """
        if not self.cuts:
            return with_columns(
                rows,
                **{name: _lag_array_expr(value_expr, count, self.keys, self.order)},
            )
        slice_keys = (*self.keys, "_slice")
        values = select_columns(
            self._hot_rows(), *slice_keys, _place=self._place(), _value=value_expr
        )
        last_values = top_n_per_key(
            values, slice_keys, "_value IS NULL, _place DESC", count, "_rank"
        )
        lagged = with_columns(
            last_values, _before=_lag_array_expr("_value", count, self.keys, ["_place"])
        )
        carry_over = aggregate_by(
            lagged, slice_keys, _opening="min_by(_before, _place)"
        )
        partial_lags = with_columns(
            self._sliced(rows),
            **{name: _lag_array_expr(value_expr, count, slice_keys, self.order)},
        )
        merged_expr = f"""IF(_opening IS NULL OR {name}[{count - 1}] IS NOT NULL, {name},
                       slice(concat(array_compact({name}), _opening), 1, {count}))"""
        return with_columns(
            self._opened(partial_lags, carry_over), **{name: merged_expr}
        ).drop("_opening")

    def _hot_rows(self) -> DataFrame:
        return self._sliced(self.source.filter(self._is_hot()))

    def _place(self) -> str:
        return _place(self.keys, self.order)

    def _is_hot(self) -> str:
        return f"{_group_hash_expr(self.keys)} IN ({', '.join(f'{group}L' for group in self.hot_groups)})"

    def _sliced(self, rows: DataFrame) -> DataFrame:
        """Add ``_slice``: in hot groups, the number of boundaries at or before the row, by binary search."""
        with_sort_key = with_columns(rows, _place=self._place())
        sort_key = col("_place")
        sort_key_type = with_sort_key.select(sort_key).schema[0].dataType.simpleString()
        boundaries = from_json(
            lit(f"[{','.join(self.cuts)}]"),
            f"array<{sort_key_type}>",
            JSON_TIMESTAMP_OPTIONS,
        )
        strides = [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        slice_index = aggregate(
            lit(strides),
            lit(0),
            lambda n, stride: when(
                get(boundaries, n + stride - 1) <= sort_key, n + stride
            ).otherwise(n),
        )
        is_hot = expr(self._is_hot())
        return with_sort_key.withColumn("_slice", when(is_hot, slice_index)).drop(
            "_place"
        )

    def _opened(self, rows: DataFrame, carry_over: DataFrame) -> DataFrame:
        """Broadcast-join each slice's carry-over row; the slice count bounds that table's size."""
        return look_up(rows, broadcast(carry_over), *self.keys, "_slice").drop("_slice")


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], name: str
) -> DataFrame:
    """Number all rows from 1 in the given order, without a single-partition sort."""
    numbered = Series.over(rows, (), order).running_totals(rows, **{name: "1L"})
    return with_columns(numbered, **{name: f"{name} + 1"})


def _sample_slice_boundaries(
    rows: DataFrame, groupings: Sequence[Sequence[str]], order: Sequence[str]
) -> list[dict[int, list[str]]]:
    """Return sampled sort keys (as JSON) spaced about one slice apart, per grouping and group.

    The sizes of the sample and the result are bounded by the number of slices, not the row count.
    """
    conf = rows.sparkSession.conf
    cluster_max_slices = _SLICES_PER_PARTITION * int(
        conf.get("spark.sql.shuffle.partitions")
    )
    max_slices = int(
        conf.get(MAX_SLICES_SETTING, str(min(cluster_max_slices, _DEFAULT_MAX_SLICES)))
    )
    # Without grouping keys, slice even small inputs so that no window spans a whole table.
    default_min_rows = MIN_SLICE_ROWS if all(groupings) else _SAMPLES_PER_SLICE
    row_count = rows.count()
    rows_per_slice = max(
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(default_min_rows))),
        row_count // max_slices,
    )

    boundaries = [defaultdict(list) for _ in groupings]
    if row_count < 2 * rows_per_slice:
        return boundaries
    samples_per_slice = min(rows_per_slice, _SAMPLES_PER_SLICE)
    sort_key_exprs = ", ".join(_place(keys, order) for keys in groupings)
    boundary_rows = (
        rows.sample(fraction=samples_per_slice / rows_per_slice, seed=0)
        .selectExpr(f"posexplode(array({sort_key_exprs})) AS (number, place)")
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY number, place.grp ORDER BY place) AS n",
        )
        .filter(f"n % {samples_per_slice} = 0")
        .select("number", "place.grp", "n", to_json("place", JSON_TIMESTAMP_OPTIONS))
    )
    for grouping_index, group, _, boundary in sorted(boundary_rows.collect()):
        boundaries[grouping_index][group].append(boundary)
    return boundaries


def _group_hash_expr(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})" if keys else "0L"


def _place(keys: Sequence[str], order: Sequence[str]) -> str:
    fields = ", ".join(f"{sql} AS o{index}" for index, sql in enumerate(order))
    return f"struct({_group_hash_expr(keys)} AS grp, {fields})"


def _window_spec(keys: Sequence[str], order: Sequence[str]) -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {', '.join(order)}"


def _running_total_exprs(
    value_exprs: dict[str, str], keys: Sequence[str], order: Sequence[str]
) -> dict[str, str]:
    window = (
        f"{_window_spec(keys, order)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return {
        name: f"coalesce(sum({sql}) OVER ({window}), 0)"
        for name, sql in value_exprs.items()
    }


def _lag_array_expr(
    value_expr: str, count: int, keys: Sequence[str], order: Sequence[str]
) -> str:
    window = _window_spec(keys, order)
    lags = (
        f"lag({value_expr}, {n}) IGNORE NULLS OVER ({window})"
        for n in range(1, count + 1)
    )
    return f"array({', '.join(lags)})"
