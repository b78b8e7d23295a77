"""Jobs that overwrite the feature and training tables."""

from pyspark.sql import DataFrame

from flightlens.operators.columns import observe_metrics
from flightlens.operators.features import base_features, build_features, full_features
from flightlens.operators.keyed import look_up
from flightlens.operators.labels import label_flights
from flightlens.operators.periods import PERIOD_COLUMN, Periods
from flightlens.operators.quality import weather_coverage_aggs
from flightlens.operators.training_table import clean_training_rows, build_training_rows
from flightlens.operators.weather import FlightWeather
from flightlens.plans.reporting import Report, log_report, require_non_empty
from flightlens.plans.warehouse import Warehouse


def store_base_features(
    warehouse: Warehouse,
    flights: DataFrame,
    weather: DataFrame,
    airports: DataFrame,
    periods: Periods | None = None,
) -> Report:
    """Build and store base features from flights and cleaned weather. Raises if either is empty."""
    require_non_empty(flights=flights, weather=weather)
    base_df = base_features(
        flights, FlightWeather.from_history(weather, airports), periods=periods
    )
    base_df, get_coverage = observe_metrics(base_df, **weather_coverage_aggs())
    row_count = warehouse.base_features.replace(base_df, periods=periods)
    return log_report(
        "base features",
        rows_before_weather=flights.count(),
        rows=row_count,
        **get_coverage()
    )


def store_full_features(
    warehouse: Warehouse, daily_metrics: DataFrame | None
) -> Report:
    """Build and store full features from the base table. Raises if no flight has a scheduled time."""
    with warehouse.base_features.dealt() as (base_df, periods):
        require_non_empty(scheduled_flights=base_df.filter("sched_utc IS NOT NULL"))
        return _store_features(
            warehouse, full_features(base_df, daily_metrics, periods), periods
        )


def rebuild_features(
    warehouse: Warehouse,
    flights: DataFrame,
    weather: FlightWeather,
    daily_metrics: DataFrame | None,
) -> Report:
    """Rebuild full features without storing the base table. Raises if no flight has a scheduled time."""
    require_non_empty(
        scheduled_flights=label_flights(flights).filter("sched_utc IS NOT NULL")
    )
    return _store_features(warehouse, build_features(flights, weather, daily_metrics))


def store_training_table(
    warehouse: Warehouse,
    flights: DataFrame,
    weather: DataFrame,
    airports: DataFrame,
    periods: Periods | None = None,
) -> Report:
    """Overwrite the simple training table. Raises if flights or cleaned weather are empty."""
    require_non_empty(flights=flights, weather=weather)
    join = periods.by_need(label_flights(flights)) if periods else look_up
    training_df = build_training_rows(flights, weather, airports, join=join)
    row_count = warehouse.training.replace(training_df, allow_empty=True)
    return log_report("training table", rows=row_count)


def store_clean_training_table(warehouse: Warehouse) -> Report:
    """Overwrite the cleaned training table. Raises if the source training table is empty."""
    training_df = warehouse.training.read()
    require_non_empty(training_rows=training_df)
    row_count = warehouse.clean_training.replace(
        clean_training_rows(training_df), allow_empty=True
    )
    return log_report(
        "clean training table", rows_before=training_df.count(), rows=row_count
    )


def _store_features(
    warehouse: Warehouse, features: DataFrame, periods: Periods | None = None
) -> Report:
    row_count = warehouse.features.replace(features, grouped=True, periods=periods)
    return log_report(
        "features", rows=row_count, columns=len(features.drop(PERIOD_COLUMN).columns)
    )
