"""Definitions of the tables that the jobs maintain under a single root folder."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flightlens import schemas
from flightlens.functions.times import utc_date
from flightlens.operators.columns import with_columns
from flightlens.operators.history import HISTORY_FILL_EXPRS
from flightlens.operators.keyed import look_up
from flightlens.sources.scratch import create_scratch_folder
from flightlens.sources.status import STATUS_KEY
from flightlens.sources.tables import Day, Table, joint_run


class FeatureTable(Table):
    """Historical features, partitioned by scheduled UTC date.

    Hub baselines are the fallback for flights with too little history, and every incremental load
    changes them across all partitions. An incrementally maintained table therefore stores the
    baselines once per hub and fills them in on read.
    """

    def __init__(
        self, spark: SparkSession, path: str, run: str, baselines: Table, **options
    ):
        partition_expr = utc_date("sched_utc")
        super().__init__(
            spark, path, day=partition_expr, run=run, indexed="number_raw", **options
        )
        self._baselines = baselines

    def is_kept_by_loads(self) -> bool:
        """Return whether the last write was an incremental load rather than a full rebuild."""
        baselines_run = self._baselines.last_run()
        return baselines_run is not None and baselines_run == self.last_run()

    def read_unfilled(self, days: Collection[Day]) -> DataFrame:
        return super().read(days)

    def read(
        self, days: Collection[Day] | None = None, wanted: Collection[str] | None = None
    ) -> DataFrame:
        return self.filled(super().read(days, wanted))

    def filled(self, df: DataFrame) -> DataFrame:
        """Fill missing history features in rows of this table with the hub baselines."""
        if not self.is_kept_by_loads():
            return df
        with_baselines = look_up(df, self._baselines.read(), "airport_iata")
        return with_columns(with_baselines, **HISTORY_FILL_EXPRS).select(df.columns)


class Warehouse:
    """Catalog of all stored tables. Tables with a ``day`` are read and merged by date partition.

    ``buckets`` sets the bucket count per partition for features, predictions and status when they
    are first written or overwritten. The count persists, so later runs do not need to pass it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run: str = "batch",
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = str(root)
        self._run = run
        self._buckets = buckets

        def table(
            name: str,
            schema: schemas.TableSchema | None = None,
            day: str | None = None,
            *key,
            **options,
        ) -> Table:
            return Table(spark, f"{self.root}/{name}", schema, day, key, run, **options)

        indexed_table = partial(table, indexed="number_raw")
        sched_date = utc_date("sched_utc")
        flight_key = ("number_raw", "sched_utc")
        id_bucketing = {"bucket_key": ("flight_id",), "buckets": buckets}
        status_bucketing = {"bucket_key": STATUS_KEY, "buckets": buckets}

        # State for incremental feature updates, and the change log of each load.
        self.route_totals = table("route_totals", schemas.ROUTE_TOTALS_SCHEMA)
        self.hub_baselines = table("hub_baselines", schemas.HUB_BASELINES_SCHEMA)
        self.last_legs = table("last_legs", schemas.LAST_LEGS_SCHEMA)
        self.traffic_hours = table(
            "traffic_hours", schemas.TRAFFIC_HOURS_SCHEMA, utc_date("hour_utc")
        )
        self.young_flights = table(
            "young_flights", schemas.SHORT_HISTORY_FLIGHTS_SCHEMA, sched_date
        )
        self.feature_changes = table(
            "feature_changes", schemas.FEATURE_CHANGES_SCHEMA, "load_no"
        )

        # Tracks scored partitions so that a prediction refresh can skip up-to-date ones.
        self.scored_days = table("scored_days", schemas.SCORED_DAYS_SCHEMA)

        # Historical tables, rebuilt by each batch run.
        self.airports = table("airports", schemas.INPUT_SCHEMAS["airports"])
        self.weather = table("weather", schemas.STATION_WEATHER_SCHEMA)
        self.hub_weather = table("hub_weather")
        self.hubs_without_weather = table(
            "hubs_without_weather", {"airport_iata": "string"}
        )
        self.flights = indexed_table(
            "flights", day=utc_date("coalesce(dep_sched_utc, arr_sched_utc)")
        )
        self.far_ends = table("far_ends", schemas.FAR_ENDS_SCHEMA, sched_date)
        self.base_features = table("base_features")
        self.features = FeatureTable(
            spark, f"{self.root}/features", run, self.hub_baselines, **id_bucketing
        )
        self.training = table("training")
        self.clean_training = table("clean_training")
        self.predictions = indexed_table(
            "predictions", schemas.PREDICTIONS_SCHEMA, sched_date, **id_bucketing
        )
        self.published_models = table("published_models", {"folder": "string"})

        # Live tables with one window per hub, overwritten per hub.
        self.live_forecast = table("live_forecast", schemas.FORECAST_SCHEMA)
        self.live_flights = table("live_flights")
        self.live_base_features = table("live_base_features")
        self.live_features = table("live_features")
        self.live_predictions = table("live_predictions")

        # State accumulated across runs.
        self.status = indexed_table(
            "flight_status",
            schemas.FLIGHT_STATUS_SCHEMA,
            "flight_date",
            *STATUS_KEY,
            **status_bucketing,
        )
        self.snapshots = indexed_table(
            "snapshots", schemas.STORED_SNAPSHOT_SCHEMA, "flight_date", *flight_key
        )
        self.delay_trend = table(
            "delay_trend", schemas.DELAY_TREND_SCHEMA, "flight_date"
        )
        self.forecast_hours = table(
            "forecast_hours", schemas.FORECAST_HOURS_SCHEMA, utc_date("hour_utc")
        )
        self.movements = table(
            "hourly_movements", schemas.HOURLY_MOVEMENTS_SCHEMA, utc_date("hour_utc")
        )

        # Feed history, retained so that the live cycle can recompute any snapshot.
        self.sightings = table(
            "sightings", schemas.SIGHTED_FLIGHTS_SCHEMA, sched_date, *flight_key
        )
        self.sighted_days = table("sighted_days", schemas.SIGHTED_DAYS_SCHEMA)
        self.status_history = table(
            "status_history", schemas.FLIGHT_STATUS_SCHEMA, "flight_date", "poll_id"
        )
        forecast_date = utc_date("coalesce(hour_utc, fetched_at)")
        self.forecast_history = table(
            "forecast_history",
            schemas.HUB_FORECASTS_SCHEMA,
            forecast_date,
            "poll_id",
            "hour_utc",
        )
        fetch_date = utc_date("fetched_at")
        self.board_history = table(
            "board_history", schemas.BOARD_HISTORY_SCHEMA, fetch_date, "poll_id"
        )

        # The live cycle's outcome for each board poll, and the current state of each hub.
        self.run_log = table("run_log", schemas.RUN_LOG_SCHEMA, fetch_date, "poll_id")
        self.stale_log = table("stale_log", schemas.STALE_LOG_SCHEMA)
        self.hub_state = table("hub_state", schemas.HUB_STATE_SCHEMA)

        # Answers to user requests, including rejected ones.
        self.request_answers = table("request_answers")
        self.scenario_answers = table("scenario_answers")

        # The two legacy feeds.
        self.raw_flights = table("raw_flights", schemas.RAW_FLIGHTS_SCHEMA)
        departure_date = utc_date("scheduled_departure_utc")
        self.cleaned_flights = table(
            "cleaned_flights",
            schemas.CLEANED_FLIGHTS_SCHEMA,
            departure_date,
            "source_id",
        )
        self.raw_observations = table(
            "raw_observations", schemas.RAW_OBSERVATIONS_SCHEMA
        )
        self.cleaned_observations = table(
            "cleaned_observations", schemas.CLEANED_OBSERVATIONS_SCHEMA
        )
        self.archive = table("archive", {"document": "string"})

        # Live cycle failures and polls queued for retry.
        self.failed_steps = table("failed_steps", schemas.FAILED_STEPS_SCHEMA)
        self.deferred_polls = table("deferred_polls", schemas.DEFERRED_POLLS_SCHEMA)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse scoped to the Spark application."""
        return cls(spark, create_scratch_folder(spark))

    def new_model_folder(self) -> str:
        return f"{self.root}/models/{uuid.uuid4().hex}"

    def checkpoint_folder(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def for_run(self, run: str) -> Warehouse:
        """Return a warehouse over the same tables that tags its writes with ``run``."""
        return Warehouse(self.spark, self.root, run, self._buckets)

    def with_buckets(self, buckets: int) -> Warehouse:
        """Return a warehouse over the same tables that uses this bucket count for full writes."""
        return Warehouse(self.spark, self.root, self._run, buckets)

    @contextmanager
    def all_or_nothing(self) -> Iterator[Warehouse]:
        """Open a transaction that allows one write per table and commits atomically on exit."""
        with joint_run(self.spark, self.root) as run:
            yield self.for_run(run)
