"""Daily traffic and air traffic flow management (ATFM) metrics per hub, from an authority."""

from pyspark.sql import DataFrame

from flightlens.functions.numbers import nan_to_null
from flightlens.functions.times import utc_date
from flightlens.operators.columns import with_columns, aggregate_by
from flightlens.operators.keyed import LookupFn, look_up
from flightlens.schemas import ATFM_METRIC_FIELDS, TRAFFIC_METRIC_FIELDS, TableSchema

TRAFFIC_COLUMNS = tuple(f"ans_traffic_{name}" for name in TRAFFIC_METRIC_FIELDS)
ATFM_COLUMNS = tuple(f"ans_atfm_{name}" for name in ATFM_METRIC_FIELDS)


def build_daily_metrics(
    traffic_df: DataFrame, atfm_df: DataFrame, airports_df: DataFrame
) -> DataFrame:
    """Return one row per hub and day with each source's latest report. Either may be missing."""
    reports_df = traffic_df.unionByName(atfm_df, allowMissingColumns=True).filter(
        "stat_date IS NOT NULL"
    )
    daily_df = aggregate_by(
        reports_df,
        ["upper(airport) AS airport_icao", "stat_date AS ref_date"],
        **_latest_report_aggs("traffic", TRAFFIC_METRIC_FIELDS),
        **_latest_report_aggs("atfm", ATFM_METRIC_FIELDS),
    )
    hub_daily_df = daily_df.join(airports_df, "airport_icao")
    return hub_daily_df.select(
        "airport_iata", "ref_date", *TRAFFIC_COLUMNS, *ATFM_COLUMNS
    )


def with_daily_metrics(
    df: DataFrame, metrics_df: DataFrame, lookup_fn: LookupFn = look_up
) -> DataFrame:
    """Add ``ref_date``, the UTC date of the prediction time, and the hub's metrics for that day."""
    dated_df = with_columns(df, ref_date=utc_date("ref_hour_utc"))
    return lookup_fn(dated_df, metrics_df, "airport_iata", "ref_date")


def _latest_report_aggs(source: str, metric_fields: TableSchema) -> dict[str, str]:
    """Build aggregations that select each metric from the source's latest report.

    IDs are unique, so all metrics come from the same report. Rows from the other source have a null
    ID and are ignored.
    """
    latest_exprs = {name: f"max_by({name}, {source}_id)" for name in metric_fields}
    return {
        f"ans_{source}_{name}": (
            nan_to_null(latest_exprs[name]) if dtype == "double" else latest_exprs[name]
        )
        for name, dtype in metric_fields.items()
    }
