"""Delay propagation queries for aircraft rotations and an airline's downstream departures."""

from pyspark.sql import DataFrame, SparkSession

from flightlens.operators import knock_on, rotations
from flightlens.operators.status import filter_open_flights, with_live_status
from flightlens.plans.analysis import Analysis


def next_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's next two legs with the same aircraft on the same day."""
    return rotations.next_rotations(Analysis(spark, data_dir).labelled)


def delay_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each flight's delay propagates to the aircraft's next two legs."""
    data = Analysis(spark, data_dir)
    return rotations.delay_propagation(with_live_status(data.predicted, data.status))


def rotation_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate delays through each aircraft's full daily rotation."""
    data = Analysis(spark, data_dir)
    return rotations.rotation_cascade(with_live_status(data.predicted, data.status))


def reactionary_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chains of consecutive delayed legs and trace each back to its originating leg."""
    return rotations.reactionary_chains(Analysis(spark, data_dir).labelled)


def downstream_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same airline's first five departures within three hours after each flight."""
    return knock_on.downstream_departures(Analysis(spark, data_dir).labelled)


def knock_on_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minutes each open flight's predicted delay adds to its downstream departures."""
    data = Analysis(spark, data_dir)
    return knock_on.compute_knock_on_delays(
        filter_open_flights(data.scored, data.status), data.flights
    )


def knock_on_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate observed delays through downstream departures until convergence."""
    return knock_on.knock_on_closure(Analysis(spark, data_dir).labelled)
