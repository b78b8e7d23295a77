"""Lazy DataFrames derived from a directory of input tables, without writing to a warehouse."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from flightlens.models.inputs import TRAINING_METADATA
from flightlens.models.scoring import predict_flights, score_flights
from flightlens.models.trees import TreeModels
from flightlens.operators.daily import build_daily_metrics
from flightlens.operators.features import build_features
from flightlens.operators.labels import LABEL_COLUMNS, label_flights
from flightlens.operators.periods import Periods
from flightlens.operators.requests import parse_requests
from flightlens.operators.snapshots import build_flight_snapshots
from flightlens.operators.weather import FlightWeather, clean_weather
from flightlens.sources.inputs import InputTables
from flightlens.sources.scratch import materialize
from flightlens.sources.status import get_latest_status

_NON_INPUT_COLUMNS = (
    "flight_id",
    "airport_iata",
    "number_raw",
    "sched_utc",
    "sched_hour_utc",
    *LABEL_COLUMNS,
)


class Analysis:
    """Lazy pipeline stages. Each builds on upstream query plans, so a query reads only what it needs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.inputs = InputTables(spark, data_dir)

    @cached_property
    def flights(self) -> DataFrame:
        return self.inputs.read("flights")

    @cached_property
    def labelled(self) -> DataFrame:
        return label_flights(self.flights)

    @cached_property
    def airports(self) -> DataFrame:
        return self.inputs.read("airports")

    @cached_property
    def weather(self) -> DataFrame:
        return clean_weather(self.inputs.read("weather_hourly"))

    @cached_property
    def flight_weather(self) -> FlightWeather:
        return FlightWeather.from_history(self.weather, self.airports)

    @cached_property
    def daily(self) -> DataFrame | None:
        """Daily metrics, or None if either source table is missing."""
        source_tables = ("daily_traffic", "daily_atfm")
        if not all(map(self.inputs.has, source_tables)):
            return None
        return build_daily_metrics(*map(self.inputs.read, source_tables), self.airports)

    @cached_property
    def features(self) -> DataFrame:
        return build_features(self.flights, self.flight_weather, self.daily)

    @cached_property
    def training_features(self) -> DataFrame:
        """Model inputs and labels with missing history left null, materialized for reuse."""
        features = build_features(
            self.flights, self.flight_weather, self.daily, fill=False
        )
        input_columns = [
            name for name in features.columns if name in TRAINING_METADATA.inputs
        ]
        return materialize(features.select(*_NON_INPUT_COLUMNS, *input_columns))

    @cached_property
    def models(self) -> TreeModels:
        return TreeModels.load(self.inputs.read("model_trees"))

    @cached_property
    def scored(self) -> DataFrame:
        """Features with unrounded scores."""
        return score_flights(self.features, self.models)

    @cached_property
    def predicted(self) -> DataFrame:
        """Features with rounded scores and delay causes."""
        return predict_flights(self.features, self.models)

    @cached_property
    def status(self) -> DataFrame:
        return get_latest_status(self.inputs.read("status_polls"))

    @cached_property
    def snapshots(self) -> DataFrame:
        """One snapshot per flight. Reuses the features' partitioning, so rows stay grouped by day."""
        periods = Periods.of(self.labelled)
        features = build_features(
            self.flights, self.flight_weather, self.daily, periods=periods
        )
        predicted = predict_flights(features, self.models)
        return build_flight_snapshots(
            predicted, self.status, dealt=(periods, self.labelled)
        )

    @cached_property
    def requests(self) -> DataFrame:
        return parse_requests(self.inputs.read("flight_requests"))
