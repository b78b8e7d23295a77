"""Measure drift between live model inputs and the same inputs later computed from history.

A live window covers only seven hours of flights and a forecast, whereas the models were trained on
features computed from the full history. Inputs with high drift are unreliable for live scoring.
"""

from pyspark.sql import DataFrame

from flightlens.functions.numbers import compiled_apart, double, round_half_even
from flightlens.functions.text import string_array_literal
from flightlens.models.inputs import DEPLOYED_METADATA, ModelMetadata, build_input_exprs
from flightlens.operators.columns import with_columns, select_columns, aggregate_by
from flightlens.operators.keyed import look_up, split_by_bloom_filter
from flightlens.operators.series import Series
from flightlens.sources.scratch import materialize

# Differences below NOISE are rounding error. Distributions are compared to DECIMALS places.
NOISE, DECIMALS = 1e-9, 6

_HUB_INPUT_KEY = ("airport_iata", "input_no")
# From this magnitude up, the spacing between doubles exceeds 10**-DECIMALS, so rounding is skipped.
_COARSE_BIN_SIZE = 2**33


def compute_input_drift(
    live: DataFrame, history: DataFrame, metadata: ModelMetadata = DEPLOYED_METADATA
) -> DataFrame:
    """Return the mismatch count, mean difference and KS distance per hub and numeric input.

    Each live feature row with a ``flight_id`` is joined to that flight's history row. Missing
    values default to 0, as in scoring. ``ks_distance`` is the exact Kolmogorov-Smirnov statistic.
    """
    live_inputs = select_columns(
        live, "airport_iata", "flight_id", live=_numeric_inputs_expr(live, metadata)
    )
    live_inputs = materialize(live_inputs.filter("flight_id IS NOT NULL"))
    candidates, _ = split_by_bloom_filter(history, live_inputs, "flight_id")
    history_inputs = select_columns(
        candidates, "flight_id", history=_numeric_inputs_expr(history, metadata)
    )
    joined = materialize(look_up(live_inputs, history_inputs, "flight_id"))
    pairs = joined.selectExpr(
        "airport_iata", "posexplode(arrays_zip(live, history)) AS (input_no, pair)"
    ).select(*_HUB_INPUT_KEY, "pair.*")
    is_mismatch = f"abs(live - history) >= {double(NOISE)}"
    stats = aggregate_by(
        pairs,
        _HUB_INPUT_KEY,
        n_pairs="count(*)",
        n_differ=f"count_if({is_mismatch})",
        mean_live="avg(live)",
        mean_history="avg(history)",
        mean_abs_diff=f"avg(IF({is_mismatch}, abs(live - history), 0D))",
    )
    return select_columns(
        look_up(stats, _max_cdf_gaps(pairs), *_HUB_INPUT_KEY),
        "airport_iata",
        f"{string_array_literal(metadata.numeric_inputs)}[input_no] AS input_name",
        *stats.columns[len(_HUB_INPUT_KEY) :],
        ks_distance="coalesce(gap, 0) / n_pairs",
    )


def _numeric_inputs_expr(features: DataFrame, metadata: ModelMetadata) -> str:
    input_exprs = build_input_exprs(features, metadata)
    numeric_exprs = [input_exprs[name] for name in metadata.numeric_inputs]
    return f"array({', '.join([*map(compiled_apart, numeric_exprs[:1]), *numeric_exprs[1:]])})::array<double>"


def _max_cdf_gaps(pairs: DataFrame) -> DataFrame:
    """Return the maximum ``gap`` between live and history cumulative counts per hub and input.

    Live values count +1 and history values -1. Equal values cancel out, first per pair and then per
    value, so only the remainder is sorted. High-volume hubs are sorted in slices.
    """
    steps = pairs.filter("live <> history").selectExpr(
        *_HUB_INPUT_KEY, "stack(2, live, 1L, history, -1L) AS (value, step)"
    )
    rounded = f"IF(abs(value) < {double(_COARSE_BIN_SIZE)}, {round_half_even('value', DECIMALS)}, value)"
    net_steps = aggregate_by(
        with_columns(steps, value=rounded), [*_HUB_INPUT_KEY, "value"], step="sum(step)"
    )
    nonzero_steps = materialize(net_steps.filter("step <> 0"))
    # The steps sum to 0, so exclusive and inclusive running totals take the same set of values.
    cumulative = Series.over(nonzero_steps, _HUB_INPUT_KEY, ["value"]).running_totals(
        nonzero_steps, lead="step"
    )
    return aggregate_by(cumulative, _HUB_INPUT_KEY, gap="max(abs(lead))")
