"""Dashboard metrics per hub and local day, aggregated from delay snapshots."""

from pyspark.sql import DataFrame

from flightlens.functions.delays import MAJOR_DELAY, is_delayed
from flightlens.functions.numbers import round_ratio
from flightlens.functions.times import HUB_TIMEZONE, local_hour
from flightlens.operators.columns import with_columns, select_columns, aggregate_by

HUB_DAY_KEY = ("airport_iata", "flight_date")

_IS_DELAYED = is_delayed("delay_status")
_FLIGHT_COUNT_AGGS = {
    "total_flights": "count(*)",
    "delayed_flights": f"count_if({_IS_DELAYED})",
}


def compute_active_hour_trend(
    snapshots_df: DataFrame, timezone: str = HUB_TIMEZONE
) -> DataFrame:
    """Compute total flights, delayed flights and delay percentage per local hour with flights."""
    hour_expr = f"{local_hour('sched_utc', timezone)} AS local_hour"
    counts_df = aggregate_by(
        snapshots_df, [*HUB_DAY_KEY, hour_expr], **_FLIGHT_COUNT_AGGS
    )
    return with_columns(
        counts_df, delay_rate=round_ratio("100 * delayed_flights", "total_flights", 1)
    )


def hourly_delay_trend(
    snapshots_df: DataFrame, timezone: str = HUB_TIMEZONE
) -> DataFrame:
    """Compute the delay trend with 24 labeled hours per hub and day, zero-filling empty hours."""
    metric_columns = (*_FLIGHT_COUNT_AGGS, "delay_rate")
    # collect_list is bounded to 24 rows per hub and day.
    daily_df = aggregate_by(
        compute_active_hour_trend(snapshots_df, timezone),
        HUB_DAY_KEY,
        hours=f"map_from_entries(collect_list(struct(local_hour, struct({', '.join(metric_columns)}))))",
    )
    return select_columns(
        daily_df.selectExpr("*", "explode(sequence(0, 23)) AS local_hour"),
        *HUB_DAY_KEY,
        hour_label="format_string('%02d:00', local_hour)",
        **{name: f"coalesce(hours[local_hour].{name}, 0)" for name in metric_columns},
    )


def cause_breakdown(snapshots_df: DataFrame) -> DataFrame:
    """Count delayed flights per cause, ranked within each hub and day.

    If the model assigned no cause, one is inferred from the weather and the length of the delay. A
    day with flights but no delays gets a single placeholder row so that its chart is not empty.
    """
    cause_expr = f"""CASE
        WHEN NOT {_IS_DELAYED} THEN NULL
        WHEN ml_cause <> '' THEN ml_cause
        WHEN wx_weather_code > 50 OR wx_precipitation > 0 THEN 'Weather'
        WHEN resolved_delay_min >= {MAJOR_DELAY} THEN 'Reactionary'
        ELSE 'Congestion' END"""
    counts_df = aggregate_by(
        snapshots_df, [*HUB_DAY_KEY, f"{cause_expr} AS cause"], n_flights="count(*)"
    )
    ranked_df = with_columns(
        counts_df,
        cause_rank=f"""row_number() OVER (
            PARTITION BY {", ".join(HUB_DAY_KEY)} ORDER BY cause IS NULL, n_flights DESC, cause)""",
    )
    return with_columns(
        ranked_df.filter("cause IS NOT NULL OR cause_rank = 1"),
        cause="coalesce(cause, 'No delay data')",
        n_flights="IF(cause IS NULL, 1, n_flights)",
    )


def daily_summary(snapshots_df: DataFrame) -> DataFrame:
    """Compute total flights, delayed flights and the last update time per hub and day."""
    return aggregate_by(
        snapshots_df,
        HUB_DAY_KEY,
        **_FLIGHT_COUNT_AGGS,
        last_updated_utc="max(last_updated_utc)",
    )
