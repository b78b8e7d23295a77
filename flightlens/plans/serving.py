"""Read-only dashboard views over the warehouse tables. Nothing is rebuilt or rescored."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from flightlens.functions.times import timestamp_literal, local_date, is_on_utc_date
from flightlens.operators import board, dashboard, rotations
from flightlens.operators.columns import select_columns
from flightlens.operators.keyed import look_up
from flightlens.operators.series import with_global_row_number
from flightlens.operators.sightings import with_stored_prediction
from flightlens.operators.status import drop_status_placeholders, with_live_status
from flightlens.operators.weather import get_current_hub_weather
from flightlens.plans.predictions import stored_predicted_flights
from flightlens.plans.warehouse import Warehouse
from flightlens.sources.status import STATUS_KEY
from flightlens.sources.tables import Table

VIEWS = (
    "flight_board",
    "recent_flights",
    "delay_propagation",
    "hourly_delay_trend",
    "cause_breakdown",
    "daily_summary",
    "daily_overview",
    "current_weather",
)
SERVICE_VIEWS = ("run_log", "service_health")


@dataclass(frozen=True)
class ServingViews:
    """Dashboard views over all dates, or pruned to a single ``day`` partition.

    ``day`` is a UTC date for the flight lists and the hubs' local date for the dashboard metrics.
    With ``live``, the flight lists use the hubs' current board windows instead of loaded history.
    """

    warehouse: Warehouse
    day: date | None = None
    live: bool = False

    def flight_board(self) -> DataFrame:
        """Return each flight with its delay, weather, status and prediction."""
        status = drop_status_placeholders(self._read(self.warehouse.status))
        far_ends = (
            board.far_ends(self._windows())
            if self.live
            else self._read(self.warehouse.far_ends)
        )
        join_status = self.warehouse.status.joiner()
        return board.flight_board(
            self._predicted(), far_ends, status, join_status=join_status
        )

    def recent_flights(self, limit: int = 200) -> DataFrame:
        """Return the latest flights for each hub."""
        return board.recent_flights(self._features(), limit)

    def delay_propagation(self) -> DataFrame:
        """Return how each flight's delay propagates to its aircraft's next two legs."""
        status = drop_status_placeholders(self._read(self.warehouse.status))
        return rotations.delay_propagation(with_live_status(self._predicted(), status))

    def hourly_delay_trend(self) -> DataFrame:
        """Return total and delayed flight counts per local hour."""
        return dashboard.hourly_delay_trend(self._read(self.warehouse.snapshots))

    def cause_breakdown(self) -> DataFrame:
        """Return delayed flight counts per cause."""
        return dashboard.cause_breakdown(self._read(self.warehouse.snapshots))

    def daily_summary(self) -> DataFrame:
        """Return daily totals and the last update time."""
        return dashboard.daily_summary(self._read(self.warehouse.snapshots))

    def daily_overview(self) -> DataFrame:
        """Return totals and the top delay cause per hub and day, with the hub's current weather."""
        hub_weather = (
            self.current_weather().filter("location_no = 0").drop("location_no")
        )
        causes = self.cause_breakdown().filter("cause_rank = 1")
        top_causes = select_columns(causes, *dashboard.HUB_DAY_KEY, top_cause="cause")
        summary = look_up(
            self.daily_summary().drop("last_updated_utc"),
            top_causes,
            *dashboard.HUB_DAY_KEY,
        )
        return look_up(summary, hub_weather, "airport_iata")

    def current_weather(self) -> DataFrame:
        """Return the latest stored weather at each hub's own and other stations, ignoring ``day``."""
        tables = (
            self.warehouse.live_forecast,
            self.warehouse.weather,
            self.warehouse.airports,
        )
        return get_current_hub_weather(*(table.read() for table in tables))

    def run_log(self) -> DataFrame:
        """Return the live cycle's outcome for each board poll, partitioned by UTC fetch date."""
        return self._read(self.warehouse.run_log)

    def service_health(self) -> DataFrame:
        """Return each hub's latest cycle, poll, valid board and forecast, and failed step."""
        state = self.warehouse.hub_state.read()
        failure_exprs = {
            f"last_failed_{name}": f"last_failure.{name}" for name in ("cycle", "step")
        }
        return select_columns(state, "* EXCEPT (last_failure)", **failure_exprs)

    def flight(self, flight_number: str, scheduled_at: datetime) -> DataFrame:
        """Look up a flight's snapshot and ``latest_status``, reading a few pages of a partition."""
        sched_literal = timestamp_literal(scheduled_at)
        warehouse = self.warehouse
        request = select_columns(
            warehouse.spark.range(1),
            sched_utc=sched_literal,
            flight_date=local_date(sched_literal),
        )
        snapshots = warehouse.snapshots.read(
            warehouse.snapshots.days_of(request), [flight_number]
        )
        status = drop_status_placeholders(
            warehouse.status.read(warehouse.features.days_of(request), [flight_number])
        )
        latest_status = select_columns(status, *STATUS_KEY, latest_status="struct(*)")
        return with_live_status(
            snapshots.filter(f"sched_utc = {sched_literal}"), latest_status
        )

    @property
    def _days(self) -> list[date] | None:
        return [self.day] if self.day else None

    def _read(self, table: Table) -> DataFrame:
        return table.read(self._days)

    def _windows(self) -> DataFrame:
        entries = self.warehouse.live_features.read()
        return with_global_row_number(entries, ("poll_id", "entry_no"), "flight_id")

    def _features(self) -> DataFrame:
        if not self.live:
            return self._read(self.warehouse.features)
        return self._windows().filter(
            is_on_utc_date("sched_utc", self.day) if self.day else "TRUE"
        )

    def _predicted(self) -> DataFrame:
        if not self.live:
            return stored_predicted_flights(self.warehouse, self._days)
        flights = self._features()
        predictions = self.warehouse.predictions
        return with_stored_prediction(
            flights, predictions.read(predictions.days_of(flights)), flights
        )
